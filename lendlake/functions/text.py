"""Column expressions for string normalization, comparison and parsing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lendlake.schema import AMOUNT, DATE, BOOLEAN, ID, INT, TEXT, TOTAL

# The accepted string format for each type. Spark's casts are more lenient, allowing "1.0" or "2024-3".
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_PATTERNS_BY_TYPE = {
    ID: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BOOLEAN: r"[01]",
    AMOUNT: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
}

# Patterns for JSON whitespace and strings. Possessive quantifiers avoid a regex stack overflow on long input.
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    return normalize_text(text).isin([value.lower() for value in values])


def trimmed_length(text: Column | str) -> Column:
    """Return the length without trailing spaces, which do not count towards a column's width."""
    return F.length(F.rtrim(text))


def author_name() -> Column:
    return F.concat("first_name", F.lit(" "), "last_name")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, or return null. Amounts use a wider decimal type so overflow can be reported."""
    if data_type == TEXT:
        return text
    target_type = TOTAL if data_type == AMOUNT else data_type
    return F.when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(target_type)
    )


def parse_string_object(text: Column, allow_nulls: bool = False) -> Column:
    """Parse a JSON object with string values into a map, returning null for any other input.

    `from_json` alone would coerce numbers and nested values to strings and ignore trailing text,
    so the input is validated with a regex first.
    """
    value_pattern = f"(?:{_JSON_STRING}|null)" if allow_nulls else _JSON_STRING
    entry_pattern = f"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{value_pattern}{_JSON_WHITESPACE}"
    object_pattern = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{entry_pattern}(?:,{_JSON_WHITESPACE}{entry_pattern})*+)?\}}{_JSON_WHITESPACE}\z"
    return F.from_json(F.when(text.rlike(object_pattern), text), "map<string,string>")
