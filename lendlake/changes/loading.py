"""Load import rows into the six tables, either row by row or in atomic batches.

Foreign keys must reference rows that existed before the load. Loading a loan does not change available copies.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.constraints import (
    domain_faults,
    null_faults,
    unique_key,
    width_faults,
)
from lendlake.functions.logic import any_of, first_matching_name
from lendlake.operators.claims import find_losing_claimants
from lendlake.operators.frames import union_all
from lendlake.operators.ids import assign_sequential_ids
from lendlake.operators.lookups import flag_first, flag_matches, join_summary
from lendlake.quality.constraints import find_broken_references
from lendlake.schema import TABLES, Table
from lendlake.scratch import materialize
from lendlake.sources.imports import (
    value_by_target_table,
    targets_any_table,
    parse_import_rows,
)
from lendlake.tables import Change, Tables

LOADED = "LOADED"
DUPLICATE = "DUPLICATE"
INVALID = "INVALID"

_ROW_COLUMNS = ("row_no", "batch_id", "target_table")
_TABLES_WITH_UNIQUE_KEY = [table for table in TABLES.values() if table.unique]


def load_rows(tables: Tables, raw: DataFrame, today: date) -> Change:
    """Load valid rows in row_no order. The outcome of a rejected row is its first validation error."""
    parsed_df = _parse_rows(raw, today)
    fault = F.col("fault")
    validated_df = flag_first(
        _validate_rows(tables, parsed_df),
        "key",
        "row_no",
        "gets_key",
        fault.isNull(),
        _get_existing_keys(tables),
    )
    outcome = F.coalesce(
        fault,
        F.when(F.col("key").isNull() | F.col("gets_key"), LOADED),
        F.lit(DUPLICATE),
    )
    return _insert(
        tables, parsed_df, validated_df.withColumn("outcome", outcome), ["row_no"]
    )


def load_batches(tables: Tables, raw: DataFrame, today: date) -> Change:
    """Load each batch atomically, in batch_id order. Every row gets its batch's outcome.

    A rejected batch reserves no unique keys, so a corrected batch can still be loaded after it.
    """
    parsed_df = _parse_rows(raw, today)
    validated_df = _validate_rows(tables, parsed_df)
    keys_df = validated_df.filter(F.col("key").isNotNull()).select("batch_id", "key")
    duplicate_keys_df = (
        keys_df.groupBy("batch_id", "key").count().filter(F.col("count") > 1)
    )
    existing_keys_df = join_summary(
        keys_df, _get_existing_keys(tables).distinct(), ["key"], "left_semi"
    )
    invalid_df = validated_df.filter(F.col("fault").isNotNull()).select(
        "batch_id", "fault"
    )
    rejected_df = materialize(
        union_all([invalid_df, duplicate_keys_df, existing_keys_df])
        .groupBy("batch_id")
        .agg(
            F.when(F.count("fault") > 0, INVALID).otherwise(DUPLICATE).alias("outcome")
        )
    )
    claims_df = keys_df.join(rejected_df, "batch_id", "left_anti").toDF(
        "claimant", "item"
    )
    conflicts_df = find_losing_claimants(claims_df).select(
        F.col("claimant").alias("batch_id"), F.lit(DUPLICATE).alias("outcome")
    )
    decisions_df = validated_df.join(
        rejected_df.unionByName(conflicts_df), "batch_id", "left"
    ).fillna({"outcome": LOADED})
    return _insert(tables, parsed_df, decisions_df, ["batch_id", "row_no"])


def _qualified_key(table: Table) -> Column:
    return F.concat(F.lit(f"{table.name}:"), unique_key(table))


def _get_existing_keys(tables: Tables) -> DataFrame:
    return union_all(
        tables[table.name].select(_qualified_key(table).alias("key"))
        for table in _TABLES_WITH_UNIQUE_KEY
    )


def _parse_rows(raw: DataFrame, today: date) -> DataFrame:
    """Parse import rows, adding the unique `key` and the first row-level validation error as `fault`."""

    def violates(rules: Callable[[Table], dict[str, Column]]) -> Column:
        return any_of(
            targets_any_table(name) & any_of(rules(table).values())
            for name, table in TABLES.items()
        )

    fault = first_matching_name(
        {
            "UNREADABLE": ~F.col("readable"),
            "NULL_VALUE": violates(null_faults),
            "TOO_WIDE": violates(width_faults),
            "DOMAIN": violates(domain_faults),
        }
    )
    key = value_by_target_table(
        {table.name: _qualified_key(table) for table in _TABLES_WITH_UNIQUE_KEY}
    )
    return materialize(
        parse_import_rows(raw, today).withColumns({"fault": fault, "key": key})
    )


def _validate_rows(tables: Tables, parsed_df: DataFrame) -> DataFrame:
    """Add foreign key violations as the lowest-priority `fault`, and select the columns that determine the outcome."""
    # Foreign key columns of other tables are null in a parsed row, so there is no need to filter by target table.
    orphan_dfs = [
        find_broken_references(tables, table, parsed_df, "row_no")
        for table in TABLES.values()
        if table.references
    ]
    flagged_df = flag_matches(
        parsed_df,
        union_all(orphan_dfs).select("row_no").distinct(),
        "row_no",
        "is_orphan",
    )
    fault = F.coalesce("fault", F.when(F.col("is_orphan"), "NO_PARENT"))
    return materialize(flagged_df.select(*_ROW_COLUMNS, "key", fault.alias("fault")))


def _insert(
    tables: Tables,
    parsed_df: DataFrame,
    decisions_df: DataFrame,
    order_by: Sequence[str],
) -> Change:
    """Append the LOADED rows with new ids. The outcomes also include each row's own `fault`."""
    last_ids = tables.last_ids()
    target_table = F.when(F.col("outcome") == LOADED, F.col("target_table"))
    outcomes, new_last_ids = assign_sequential_ids(
        decisions_df.select(*_ROW_COLUMNS, "outcome", "fault"),
        target_table,
        order_by,
        last_ids,
    )
    for name, table in TABLES.items():
        if new_last_ids[name] != last_ids[name]:
            ids_df = outcomes.filter(target_table == name).select("row_no", "new_id")
            columns = [F.col(field.name).cast(field.type) for field in table.fields]
            inserts_df = (
                parsed_df.filter(targets_any_table(name))
                .join(ids_df, "row_no")
                .select(F.col("new_id").alias(table.id), *columns)
            )
            tables = tables.appending(name, inserts_df)
    return Change(tables.recording(new_last_ids), outcomes)
