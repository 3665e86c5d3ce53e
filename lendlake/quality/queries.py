"""Named audits. `data_dir` holds the tables and feeds as `<name>.parquet`. Valid rows produce no output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.files import SharedPath
from lendlake.operators.frames import empty_dataframe
from lendlake.quality import audits, constraints
from lendlake.schema import DEFAULT_BUSINESS_DATE
from lendlake.sources.imports import (
    IMPORT_ROWS_SCHEMA,
    read_import_rows,
    parse_import_rows,
)
from lendlake.sources.parquet import open_tables, parquet_path
from lendlake.sources.requests import read_requests


def _read_pending_imports(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    """Read and parse the import rows in `data_dir`. The result is empty if there is no import feed, as in a store."""
    feed_path = parquet_path(data_dir, "import_rows")
    raw = (
        read_import_rows(spark, feed_path)
        if SharedPath(spark, feed_path).exists()
        else empty_dataframe(spark, IMPORT_ROWS_SCHEMA)
    )
    return parse_import_rows(raw, today)


def check_not_null(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find nulls in required columns of stored rows and pending imports."""
    return constraints.check_not_null(
        open_tables(spark, data_dir), _read_pending_imports(spark, data_dir, today)
    )


def check_unique(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find duplicate keys within and across stored rows and pending imports."""
    return constraints.check_unique(
        open_tables(spark, data_dir), _read_pending_imports(spark, data_dir, today)
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find orphaned foreign keys in stored rows and pending imports."""
    return constraints.check_foreign_keys(
        open_tables(spark, data_dir), _read_pending_imports(spark, data_dir, today)
    )


def check_domains(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find invalid copy counts, member types and loan states in stored rows and pending imports."""
    return constraints.check_domains(
        open_tables(spark, data_dir), _read_pending_imports(spark, data_dir, today)
    )


def check_widths(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find strings that exceed their column width and amounts that overflow."""
    return constraints.check_widths(
        open_tables(spark, data_dir), _read_pending_imports(spark, data_dir, today)
    )


def check_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw requests that violate the form validation rules for required fields and loan duration."""
    return audits.check_request_fields(
        read_requests(spark, parquet_path(data_dir, "requests"))
    )


def check_loan_states(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find loans whose status and dates are inconsistent."""
    return audits.check_loan_states(open_tables(spark, data_dir), today)


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose available copies plus open loans differ from their total copies."""
    return audits.reconcile_stock(open_tables(spark, data_dir))


def unreturnable_loans(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Find open loans whose return would be rejected today, so they can be fixed before a return is attempted."""
    return audits.unreturnable_loans(open_tables(spark, data_dir), today)


def reconcile_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between stored fines and the expected fine for each return."""
    return audits.reconcile_fines(open_tables(spark, data_dir))


def duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books with the same ISBN in different formats, which the unique constraint does not catch."""
    return audits.duplicate_books(open_tables(spark, data_dir))
