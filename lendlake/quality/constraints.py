"""Schema constraint checks for stored rows and pending imports.

Each check takes `pending_imports`, the output of `lendlake.sources.imports.parse_import_rows`. A violation
identifies its row by `origin` ("stored" or "import"), `table_name` and `row_id` (primary key or row_no).
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.constraints import (
    domain_faults,
    null_faults,
    unique_key,
    width_faults,
)
from lendlake.functions.text import trimmed_length
from lendlake.operators.frames import repartition_by_key, union_all
from lendlake.schema import INT, TABLES, Table
from lendlake.scratch import materialize
from lendlake.sources.imports import targets_any_table
from lendlake.tables import Tables

ROW_KEY_COLUMNS = ("origin", "table_name", "row_id")


def _tag_stored_rows(tables: Tables, table: Table) -> DataFrame:
    return tables[table.name].withColumns(
        dict(
            zip(ROW_KEY_COLUMNS, (F.lit("stored"), F.lit(table.name), F.col(table.id)))
        )
    )


def _filter_readable_rows(
    pending_imports: DataFrame, target_tables: Iterable[Table]
) -> DataFrame:
    """Select and tag parseable import rows. Predicate pushdown avoids parsing payloads for other tables."""
    df = pending_imports.filter(
        targets_any_table(*[table.name for table in target_tables]) & F.col("readable")
    )
    return df.withColumns(
        dict(
            zip(
                ROW_KEY_COLUMNS,
                (F.lit("import"), F.col("target_table"), F.col("row_no")),
            )
        )
    )


def _run_checks(
    tables: Tables,
    pending_imports: DataFrame,
    build_checks: Callable[[Table], list[Column]],
) -> DataFrame:
    """Return one row per violation, scanning each stored table once and the pending imports once.

    `build_checks` returns one struct column per check on a table, which is null for rows that pass.
    """
    checks_by_table = {
        table: F.array(*checks)
        for table in TABLES.values()
        if (checks := build_checks(table))
    }
    import_checks = F.coalesce(
        *[
            F.when(F.col("table_name") == table.name, checks)
            for table, checks in checks_by_table.items()
        ]
    )
    scans = [
        (_tag_stored_rows(tables, table), checks)
        for table, checks in checks_by_table.items()
    ]
    scans.append(
        (_filter_readable_rows(pending_imports, checks_by_table), import_checks)
    )
    exploded = union_all(
        df.select(*ROW_KEY_COLUMNS, F.explode(checks).alias("finding"))
        for df, checks in scans
    )
    return exploded.filter(F.col("finding").isNotNull()).select(
        *ROW_KEY_COLUMNS, "finding.*"
    )


def _violation_when(condition: Column, **details: object) -> Column:
    return F.when(
        condition,
        F.struct(*[F.lit(value).alias(name) for name, value in details.items()]),
    )


def check_not_null(tables: Tables, pending_imports: DataFrame) -> DataFrame:
    """Find nulls in required columns. Import rows are identified by row_no, so they need no primary key yet."""

    def build_checks(table: Table) -> list[Column]:
        conditions = {table.id: F.col("row_id").isNull(), **null_faults(table)}
        return [
            _violation_when(condition, column_name=name)
            for name, condition in conditions.items()
        ]

    return _run_checks(tables, pending_imports, build_checks)


def check_domains(tables: Tables, pending_imports: DataFrame) -> DataFrame:
    """Find invalid copy counts, member types and loan states."""

    def build_checks(table: Table) -> list[Column]:
        return [
            _violation_when(condition, rule=rule)
            for rule, condition in domain_faults(table).items()
        ]

    return _run_checks(tables, pending_imports, build_checks)


def check_widths(tables: Tables, pending_imports: DataFrame) -> DataFrame:
    """Find strings that exceed their column width, with actual and allowed lengths, and amounts that overflow."""

    def build_width_check(name: str, width: int | None, condition: Column) -> Column:
        actual = F.lit(trimmed_length(name) if width else None)
        allowed = F.lit(width)
        return _violation_when(
            condition,
            column_name=name,
            actual_length=actual.cast(INT),
            allowed_length=allowed.cast(INT),
        )

    def build_checks(table: Table) -> list[Column]:
        return [
            build_width_check(name, table.field(name).width, condition)
            for name, condition in width_faults(table).items()
        ]

    return _run_checks(tables, pending_imports, build_checks)


def check_unique(tables: Tables, pending_imports: DataFrame) -> DataFrame:
    """Find rows that share a primary or unique key with any other stored row or pending import."""

    def build_key_structs(table: Table) -> list[Column]:
        key = unique_key(table)
        return (
            [_violation_when(key.isNotNull(), key_name=table.unique_name, value=key)]
            if table.unique
            else []
        )

    primary_keys = union_all(
        _tag_stored_rows(tables, table).select(
            *ROW_KEY_COLUMNS,
            F.lit("primary_key").alias("key_name"),
            F.col(table.id).alias("value"),
        )
        for table in TABLES.values()
    )
    unique_keys = materialize(_run_checks(tables, pending_imports, build_key_structs))
    return _find_duplicate_keys(primary_keys).unionByName(
        _find_duplicate_keys(unique_keys)
    )


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Find rows with duplicate key values.

    Duplicates are rare, so materializing them first lets Spark broadcast them and avoid a second shuffle of `keys`.
    """
    join_keys = ["table_name", "key_name", "value"]
    duplicates = materialize(
        keys.groupBy(*join_keys)
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return keys.join(duplicates, join_keys).select(
        *ROW_KEY_COLUMNS, "key_name", "group_size"
    )


def find_broken_references(
    tables: Tables, table: Table, df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Find non-null foreign keys of `table` in `df` with no stored parent. `df` should be cheap to read twice.

    Each distinct id is looked up once. Missing ids are rare, so materializing them first lets
    Spark broadcast them and avoid shuffling and sorting `df`.
    """

    def select_references(name: str) -> DataFrame:
        non_null_rows = df.filter(F.col(name).isNotNull())
        return non_null_rows.select(
            *passthrough_cols,
            F.lit(name).alias("column_name"),
            F.col(name).alias("missing_id"),
        )

    def find_missing_ids(name: str, parent: str) -> DataFrame:
        parent_ids = tables[parent].select(F.col(name).alias("missing_id"))
        parent_count = parent_ids.count()
        referenced_ids = repartition_by_key(
            select_references(name).select(join_keys).distinct(),
            parent_count,
            "missing_id",
        )
        return referenced_ids.join(
            repartition_by_key(parent_ids, parent_count, "missing_id"),
            "missing_id",
            "left_anti",
        )

    join_keys = ["column_name", "missing_id"]
    missing_ids = materialize(
        union_all(
            find_missing_ids(field.name, field.parent) for field in table.references
        )
    )
    references = union_all(select_references(field.name) for field in table.references)
    return references.join(missing_ids, join_keys, "left_semi").select(
        *passthrough_cols, *join_keys
    )


def check_foreign_keys(tables: Tables, pending_imports: DataFrame) -> DataFrame:
    """Find foreign keys with no stored parent row. Pending imports never count as parents."""
    child_tables = [table for table in TABLES.values() if table.references]
    foreign_key_cols = [
        field.name for table in child_tables for field in table.references
    ]
    imports = materialize(
        _filter_readable_rows(pending_imports, child_tables).select(
            *ROW_KEY_COLUMNS, *foreign_key_cols
        )
    )
    return union_all(
        find_broken_references(
            tables,
            table,
            union_all([_tag_stored_rows(tables, table), imports]),
            *ROW_KEY_COLUMNS,
        )
        for table in child_tables
    )
