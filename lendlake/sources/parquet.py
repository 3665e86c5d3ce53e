"""Storage for the six tables, as a directory of `<table>.parquet` files or as a snapshot store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.frames import union_all
from lendlake.schema import INT, TABLES, TEXT, Table, get_table
from lendlake.session import run_concurrently
from lendlake.snapshots import Snapshot
from lendlake.tables import PARTS, Tables


def parquet_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with a declared schema, raising ValueError if the column names or types differ.

    By default, Spark would fill missing columns with nulls and ignore extra ones.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if actual_types != expected_types:
        raise ValueError(
            f"{path} has the columns {actual_types}, but {expected_types} are declared"
        )
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the six tables from a directory of table files."""
    return read_validated_parquet(
        spark, parquet_path(folder, name), get_table(name).struct
    )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in `folder` from its latest committed snapshot, falling back to plain table files."""
    snapshot = Snapshot.latest(spark, folder)
    if snapshot.version:
        return Tables.in_snapshot(snapshot)
    return Tables.reading(spark, partial(read_table, spark, folder))


def open_store(spark: SparkSession, store: str, seed: str | None = None) -> Snapshot:
    """Return the latest snapshot of a table store.

    A store without tables is initialized from `seed`, a directory of table files or another store.
    The seed files are referenced rather than copied, so they must not be moved or deleted.
    """
    snapshot = Snapshot.latest(spark, store)
    if all(part in snapshot for part in PARTS):
        return snapshot
    if seed is None:
        raise FileNotFoundError(f"no tables are installed in {store}")
    if (seed_snapshot := Snapshot.latest(spark, seed)).version:
        return snapshot.branching_from(seed_snapshot).publish({})
    validated_dfs = run_concurrently(
        spark, lambda name: read_table(spark, seed, name), TABLES
    )
    for part, table in PARTS.items():
        snapshot = snapshot.linking(
            part, parquet_path(seed, table.name), validated_dfs[table.name].schema
        )
    return snapshot.publish({})


def stage_all_tables(tables: Tables, base: Snapshot) -> Snapshot:
    """Stage all six tables and their last assigned IDs on top of `base`, without publishing them."""
    tables_copy = tables.recording(tables.last_ids())
    for part in PARTS:
        tables_copy = tables_copy.replacing(part, tables[part])
    return tables_copy.stage(base)


def write_snapshot(tables: Tables, base: Snapshot) -> Snapshot:
    """Publish all six tables in full, with their last assigned IDs, as the version after `base`."""
    return stage_all_tables(tables, base).publish({})


def profile_columns(tables: Tables) -> DataFrame:
    """Return the data type, row count, null count and maximum string length of each column in each table."""
    return union_all(
        _profile_table(table, tables[table.name]) for table in TABLES.values()
    )


def _profile_table(table: Table, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.type.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            (
                F.max(F.length(field.name))
                if field.type == TEXT
                else F.lit(None).cast(INT)
            ).alias("max_length"),
        )
        for field in table.all_fields
    ]
    profile_df = df.agg(F.array(*column_stats).alias("columns"))
    return profile_df.select(F.lit(table.name).alias("table_name"), F.inline("columns"))


def compare_tables(source: Tables, target: Tables) -> DataFrame:
    """For each table, return the target's row count and last assigned ID, and the count of rows on only one side."""
    last_ids = target.last_ids()

    def compare_table(table: Table) -> DataFrame:
        combined_df = (
            source[table.name]
            .withColumn("side", F.lit(-1))
            .unionByName(target[table.name].withColumn("side", F.lit(1)))
        )
        row_counts_df = combined_df.groupBy(*table.columns).agg(
            F.count_if(F.col("side") > 0).alias("copies"),
            F.abs(F.sum("side")).alias("unmatched"),
        )
        return row_counts_df.agg(
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.lit(last_ids[table.name]).cast("long").alias("last_id"),
            F.zeroifnull(F.sum("unmatched")).alias("differing_rows"),
        )

    return union_all(map(compare_table, TABLES.values()))
