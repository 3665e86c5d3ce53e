"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

Text operators take a DataFrame with `doc_id` and `text`. Other columns are read only if requested as
pass-through columns, and an output column overwrites a pass-through column of the same name.
"""
