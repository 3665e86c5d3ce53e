"""Parse the JSON payloads of bulk insert rows against the declared schema of their target table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendlake.functions.logic import any_of
from lendlake.functions.text import parse_string_object, parse_value
from lendlake.operators.frames import ensure_parallelism
from lendlake.schema import ID, INT, TABLES, TEXT, TODAY, get_table
from lendlake.sources.parquet import read_validated_parquet

IMPORT_ROWS_SCHEMA = StructType(
    [
        StructField("row_no", ID),
        StructField("batch_id", ID),
        StructField("target_table", TEXT),
        StructField("payload", TEXT),
    ]
)

# Insertable field names are unique across tables, so a single wide schema can hold rows for any table.
_FIELDS = [(table, field) for table in TABLES.values() for field in table.fields]


def read_import_rows(spark: SparkSession, path: str) -> DataFrame:
    return ensure_parallelism(read_validated_parquet(spark, path, IMPORT_ROWS_SCHEMA))


def as_import_rows(
    df: DataFrame, table_name: str, row_no_col: str, batch_id: int = 0
) -> DataFrame:
    """Convert a DataFrame, e.g. from a CSV file, to one import batch for a table. Missing columns use their defaults.

    `row_no_col` names a column of unique numbers that defines the row order.
    """
    string_cols = {
        column: (df[column].cast(INT) if dtype == "boolean" else df[column]).cast(TEXT)
        for column, dtype in df.dtypes
        if column in get_table(table_name).columns
    }
    payload = F.to_json(
        F.map_from_arrays(F.lit(list(string_cols)), F.array(*string_cols.values()))
    )
    return df.select(
        df[row_no_col].cast(ID), F.lit(batch_id).cast(ID), F.lit(table_name), payload
    ).toDF(*IMPORT_ROWS_SCHEMA.names)


def targets_any_table(*names: str) -> Column:
    return F.col("target_table").isin(*names)


def value_by_target_table(values: Mapping[str, Column]) -> Column:
    """Return the value for the row's target table, or null if that table is not in `values`."""
    return F.coalesce(
        *[F.when(targets_any_table(name), value) for name, value in values.items()]
    )


def parse_import_rows(raw_df: DataFrame, today: date) -> DataFrame:
    """Parse each payload once, adding a typed column per field, `readable` and `defaults_used`.

    An omitted field uses its default, while an explicit null stays null. Fields that do not belong
    to the target table are null. Only the format of the values is validated here.
    """
    payload_map = F.col("sent")
    typed_cols = {}
    parse_error_flags = []
    default_flags = []
    for table, field in _FIELDS:
        is_target = targets_any_table(table.name)
        raw_value = payload_map[field.name]
        value = parse_value(raw_value, field.type)
        if field.type != TEXT:
            parse_error_flags.append(
                is_target & raw_value.isNotNull() & F.col(field.name).isNull()
            )
        if field.default is not None:
            is_omitted = ~F.map_contains_key(payload_map, field.name)
            value = F.when(
                is_omitted, F.lit(today if field.default is TODAY else field.default)
            ).otherwise(value)
            default_flags.append((is_target & is_omitted).cast(INT))
        typed_cols[field.name] = F.when(is_target, value)

    # Exploding a single-element array blocks predicate pushdown, which would repeat the JSON parsing.
    parsed_payload = F.explode(
        F.array(parse_string_object(F.col("payload"), allow_nulls=True))
    )
    typed_df = raw_df.withColumn("sent", parsed_payload).withColumns(typed_cols)
    is_parseable = (
        targets_any_table(*TABLES)
        & payload_map.isNotNull()
        & ~any_of(parse_error_flags)
    )
    return typed_df.withColumns(
        {"readable": is_parseable, "defaults_used": sum(default_flags)}
    ).drop(payload_map)


def report_applied_defaults(raw_df: DataFrame, today: date) -> DataFrame:
    """For each parseable row, return the columns that have defaults and the number of defaults applied."""
    default_cols = [field.name for _, field in _FIELDS if field.default is not None]
    return (
        parse_import_rows(raw_df, today)
        .filter("readable")
        .select("row_no", "target_table", *default_cols, "defaults_used")
    )
