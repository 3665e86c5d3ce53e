"""Serialize reports as JSON Lines in the format that lending service clients expect."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

# Acronyms to uppercase in JSON keys, and the output date format.
ACRONYMS = {"id", "isbn"}
DATE_FORMAT = "yyyy-MM-dd'T00:00:00'"


def json_key(column: str) -> str:
    """Convert a column name to its JSON key, e.g. `fine_id` to `FineID`."""
    return "".join(
        word.upper() if word in ACRONYMS else word.capitalize()
        for word in column.split("_")
    )


def _json_value(field: StructField) -> Column:
    """Serialize a field as JSON. A null of any type becomes an empty string, which `to_json` does not support."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (IntegralType, DecimalType, BooleanType)):
        serialized = value.cast("string")
    else:
        json_array = F.to_json(F.array(value), {"dateFormat": DATE_FORMAT})
        serialized = F.regexp_extract(json_array, r"(?s)\A\[(.*)\]\z", 1)
    return F.when(value.isNull(), '""').otherwise(serialized)


def json_object(schema: StructType) -> Column:
    """Serialize a row of `schema` as a compact JSON object, with every key present and in column order."""
    entries = [
        F.concat(F.lit(f"{json.dumps(json_key(field.name))}:"), _json_value(field))
        for field in schema
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def write_json_lines(report_df: DataFrame, output_dir: str) -> None:
    """Write a report to a new directory as UTF-8 text, one JSON object per line."""
    report_df.select(json_object(report_df.schema)).write.text(output_dir)
