"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.expressions import bind, column, safe_ratio, exclude_columns
from lendlake.llm.stop_words import STOP_WORDS

SPACES = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_shouted",
)


class Rule(NamedTuple):
    """Inclusive bounds that a metric from `COUNTS` or `RATIOS` must satisfy for a document to pass."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "shouted_word_share": ("n_shouted", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

BASE_RULES = (Rule("n_words", at_least=50), Rule("repeated_word_share", at_most=0.5))
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=3, at_most=12),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.04),
    Rule("shouted_word_share", at_most=0.3),
    Rule("repeated_line_share", at_most=0.5),
    Rule("words_per_line", at_least=3),
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Returns the `carry` columns, `failed_rules` (the failing metric names), `kept` (true if no rule failed)
    and these counts:

    - `n_words` and `word_chars`: words and their total length in code points
    - `n_symbols`: characters in `SYMBOLS`
    - `n_lines` and `n_dup_lines`: non-blank lines and those that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence
    - `n_stop_words` and `n_shouted`: stop words and words that end in an exclamation mark

    Null or empty text yields 0 for every count and ratio. Duplicate rows are evaluated independently.
    Runs in O(n log n) for a text of n words and requires no shuffle.
    """
    carry_cols = [
        column(name)
        for name in exclude_columns(carry, [*COUNTS, "failed_rules", "kept"])
    ]
    counts_df = docs.select(
        *carry_cols, F.inline(F.array(_compute_counts(F.coalesce("text", F.lit("")))))
    )
    violations = [F.when(~_passes_rule(rule), rule.measure) for rule in rules]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return counts_df.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _passes_rule(rule: Rule) -> Column:
    value = (
        safe_ratio(*map(F.col, RATIOS[rule.measure]))
        if rule.measure in RATIOS
        else F.col(rule.measure)
    )
    meets_minimum = F.lit(True) if rule.at_least is None else value >= rule.at_least
    return (
        meets_minimum
        if rule.at_most is None
        else meets_minimum & (value <= rule.at_most)
    )


def _compute_counts(text: Column) -> Column:
    def build_counts_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(_stop_word_spellings()))
            ),
            "n_shouted": F.size(F.filter(words, lambda word: word.endswith("!"))),
        }
        return F.struct(*[counts[name].cast("long").alias(name) for name in COUNTS])

    all_words = F.array_remove(F.split(text, f"[{SPACES}]"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")
    )
    return bind(
        F.struct(all_words.alias("words"), non_blank_lines.alias("lines")),
        build_counts_struct,
    )


def _stop_word_spellings() -> list[str]:
    return sorted(
        {spelling for word in STOP_WORDS for spelling in (word, word.capitalize())}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams to make duplicates adjacent."""

    def build_trigram(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("text"),
            pos.alias("at"),
        )

    def count_covered(ngrams: Column) -> Column:
        matches = F.filter(
            F.sequence(F.lit(1), F.size(ngrams) - 1),
            lambda i: ngrams[i].text == ngrams[i - 1].text,
        )
        spans = F.transform(
            matches,
            lambda i: F.array(
                *[ngrams[j].at + k for j in (i - 1, i) for k in range(3)]
            ),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return bind(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered,
    )
