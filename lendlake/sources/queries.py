"""Named read and write queries. `data_dir` holds the tables and feeds as `<name>.parquet`.

Output goes to `store` or `folder`, defaulting to a scratch directory that lasts until the application exits.
"""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.frames import union_all
from lendlake.operators.ids import assign_sequential_ids
from lendlake.reports import fines
from lendlake.schema import DEFAULT_BUSINESS_DATE, ID, TABLES
from lendlake.scratch import scratch_path, scratch_scope
from lendlake.snapshots import Snapshot, Write
from lendlake.sources import imports, json_lines, parquet, requests
from lendlake.sources.parquet import open_tables, parquet_path

log = logging.getLogger(__name__)

# Dataset in which `assign_ids` records each table's last assigned ID.
LAST_ASSIGNED_IDS = "last_assigned_ids"


def read_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six tables with their declared schemas and profile every column."""
    return parquet.profile_columns(open_tables(spark, data_dir))


def write_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the six tables as one new snapshot, then read it back and compare it with the input."""
    store = store or scratch_path(spark, "store")
    tables = open_tables(spark, data_dir)
    parquet.write_snapshot(tables, Snapshot.latest(spark, store))
    return parquet.compare_tables(tables, open_tables(spark, store))


def parse_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse raw requests, store the valid ones partitioned by kind and quarantine the malformed ones."""
    base = Snapshot.latest(spark, store or scratch_path(spark, "store"))
    raw_df = requests.read_requests(spark, parquet_path(data_dir, "requests"))
    with scratch_scope(spark):
        snapshot = base.publish(
            requests.build_landing_writes(requests.parse_new_requests(base, raw_df))
        )
    quarantined_df = snapshot.read(requests.QUARANTINED_REQUESTS).select(
        "seq", "kind", "error"
    )
    return union_all(
        [quarantined_df, snapshot.read(requests.TYPED_REQUESTS).drop("requested_at")]
    )


def export_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the fines ledger as one JSON object per line, and return the lines written."""
    folder = folder or scratch_path(spark, "export")
    json_lines.write_json_lines(
        fines.fine_details(open_tables(spark, data_dir)), folder
    )
    fine_id = F.get_json_object("value", f"$.{json_lines.json_key('fine_id')}").cast(ID)
    return spark.read.text(folder).select(
        fine_id.alias("fine_id"), F.col("value").alias("json_text")
    )


def apply_defaults(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Apply column defaults to the fields omitted from import rows."""
    return imports.report_applied_defaults(
        imports.read_import_rows(spark, parquet_path(data_dir, "import_rows")), today
    )


def assign_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign import rows consecutive IDs that continue each table's sequence, and store the last assigned IDs."""
    raw_df = imports.read_import_rows(spark, parquet_path(data_dir, "import_rows"))
    imports_df = raw_df.filter(imports.targets_any_table(*TABLES)).select(
        "row_no", "target_table"
    )
    assigned_df, last_ids = assign_sequential_ids(
        imports_df,
        F.col("target_table"),
        ["row_no"],
        open_tables(spark, data_dir).last_ids(),
    )
    last_ids_df = spark.createDataFrame(
        pa.table({"table_name": list(last_ids), "last_id": list(last_ids.values())})
    )
    base = Snapshot.latest(spark, store or scratch_path(spark, "store"))
    base.publish({LAST_ASSIGNED_IDS: Write(last_ids_df, replaces=True)})
    log.info("last issued ids: %s", last_ids)
    return assigned_df
