"""Restore referential integrity across tables that were extracted at different times."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.files import SharedPath
from lendlake.operators.frames import union_all
from lendlake.operators.lookups import join_summary
from lendlake.schema import TABLES, Table
from lendlake.scratch import materialize, scratch_scope
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.parquet import open_tables, stage_all_tables
from lendlake.tables import Change, Tables

QUARANTINED_ORPHANS = "quarantined_orphans"

_CAUSE_COLUMNS = ["column_name", "parent_id", "reason", "root_table", "root_id"]


def publish_without_orphans(
    spark: SparkSession, data_dir: str, store: str
) -> DataFrame:
    """Publish the cleaned tables and quarantined rows as one version of `store`, and return each orphan's cause.

    The quarantine is partitioned by input, so rerunning on the same input overwrites only that input's rows.
    """
    source_id = f"{SharedPath(spark, data_dir).absolute()} {Snapshot.latest(spark, data_dir).version}"
    partition = f"from-{hashlib.sha256(source_id.encode()).hexdigest()[:16]}"
    with scratch_scope(spark):
        valid_tables, orphans = remove_orphans(open_tables(spark, data_dir))
        quarantine = Write(
            orphans, replaces=True, section=F.lit(partition), only=partition.__eq__
        )
        published = stage_all_tables(
            valid_tables, Snapshot.latest(spark, store)
        ).publish({QUARANTINED_ORPHANS: quarantine})
    return published.read(QUARANTINED_ORPHANS, only=partition.__eq__).select(
        "table_name", "row_id", *_CAUSE_COLUMNS
    )


def remove_orphans(tables: Tables) -> Change:
    """Remove rows whose foreign keys reference a missing or removed row. The last issued ids are preserved.

    The outcomes are the full removed rows, each with its first foreign key violation. The reason is NO_PARENT
    or PARENT_SET_ASIDE, and the root is the NO_PARENT row from which the removal cascaded.
    """
    valid_tables = tables.recording(tables.last_ids())
    orphans_by_table = {}
    for name, table in TABLES.items():
        if table.references:
            orphans_by_table[name] = materialize(
                _find_orphans(tables, table, orphans_by_table)
            )
            valid_tables = valid_tables.replacing(
                name, tables[name].join(orphans_by_table[name], table.id, "left_anti")
            )
    return Change(valid_tables, union_all(orphans_by_table.values()))


def _find_orphans(
    tables: Tables, table: Table, orphans_by_table: dict[str, DataFrame]
) -> DataFrame:
    """Return the rows of `table` that violate a foreign key.

    Only distinct key values are checked, so a hot key only goes through a partial aggregation.
    """
    df = tables[table.name]
    for field in table.references:
        parent_id = TABLES[field.parent].id
        referenced_ids = tables[table.name].select(field.name).distinct()
        violations = referenced_ids.join(
            tables[field.parent], parent_id, "left_anti"
        ).withColumn("reason", F.lit("NO_PARENT"))
        violations = violations.withColumns(
            {"root_table": F.lit(None), "root_id": F.lit(None)}
        )
        if field.parent in orphans_by_table:
            quarantined_parents = orphans_by_table[field.parent].select(
                parent_id, F.lit("PARENT_SET_ASIDE"), "root_table", "root_id"
            )
            violations = violations.union(quarantined_parents)
        cause = F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("parent_id"),
            *_CAUSE_COLUMNS[2:],
        )
        df = join_summary(
            df,
            violations.select(field.name, cause.alias(f"{field.name}_cause")),
            [field.name],
        )

    first_cause = F.coalesce(
        *[f"{field.name}_cause" for field in table.references]
    ).alias("cause")
    orphans = (
        df.select(*table.columns, first_cause)
        .dropna(subset="cause")
        .select(*table.columns, "cause.*")
    )
    table_name = F.lit(table.name)
    row_id = F.col(table.id)
    root_cols = {
        "root_table": F.coalesce("root_table", table_name),
        "root_id": F.coalesce("root_id", row_id),
    }
    return orphans.withColumns(
        {"table_name": table_name, "row_id": row_id, **root_cols}
    )
