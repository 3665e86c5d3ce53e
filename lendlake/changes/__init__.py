"""Set-based table updates that are equivalent to applying requests sequentially.

Each operation maps `Tables` to new `Tables` plus outcomes. `lendlake.plans` publishes the result.
"""
