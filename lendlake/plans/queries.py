"""Named jobs that modify data. `data_dir` holds the input tables and feeds as `<name>.parquet` and is read-only.

Each job publishes to `store` and returns results read back from it. A new store is seeded from the tables
in `data_dir`. Without a `store`, the job is a dry run whose output lasts for the lifetime of the application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.changes import handlers, loading
from lendlake.changes.effects import EDITED_BOOK_COLUMNS, EDITED_MEMBER_COLUMNS
from lendlake.changes.outcomes import INSERT_TABLE_BY_KIND, OK, OUTCOME_LOG, creates_row
from lendlake.operators.lookups import flag_matches
from lendlake.plans import batches, orphans
from lendlake.plans.install import install
from lendlake.schema import BOOKS, DEFAULT_BUSINESS_DATE, MEMBERS, TEXT, Table
from lendlake.scratch import scratch_path, scratch_scope
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.imports import read_import_rows
from lendlake.sources.parquet import open_store, open_tables, parquet_path
from lendlake.sources.requests import (
    BORROW,
    DEACTIVATE_MEMBER,
    EDIT_MEMBER,
    PATH_IDS,
    is_kind,
    read_requests,
)
from lendlake.tables import CLOSED_LOANS, Change, Tables


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, parquet_path(data_dir, "requests"))


def _load_import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_import_rows(spark, parquet_path(data_dir, "import_rows"))


def _base(spark: SparkSession, data_dir: str, store: str | None) -> Snapshot:
    return open_store(spark, store or scratch_path(spark, "store"), seed=data_dir)


def _run_handler(
    handler: handlers.Handler,
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    today: date,
) -> Change:
    """Run `handler` and return the published tables and all stored outcomes for its request kinds."""
    published = batches.run_requests(
        _base(spark, data_dir, store), _load_requests(spark, data_dir), handler, today
    )
    return Change(
        Tables.in_snapshot(published),
        published.read(OUTCOME_LOG).filter(is_kind(*handler.kinds)),
    )


def _join_outcomes_to_table(change: Change, table: Table, *columns: str) -> DataFrame:
    """Join each outcome to the current version of the row that it references or created."""
    outcomes = change.outcomes.select("seq", table.id, "result", "reason")
    return outcomes.join(change.tables[table.name], table.id, "left").select(
        "seq", *columns
    )


def _with_change_type(change: Change, table: Table) -> DataFrame:
    """Return the stored table with a `change_type` column: added, edited or unchanged."""
    change_type = (
        F.when(F.bool_or(creates_row(*INSERT_TABLE_BY_KIND)), "added")
        .otherwise("edited")
        .alias("change_type")
    )
    changed_ids = (
        change.outcomes.filter(F.col("reason") == OK).groupBy(table.id).agg(change_type)
    )
    return (
        change.tables[table.name]
        .join(changed_ids, table.id, "left")
        .fillna({"change_type": "unchanged"})
    )


def borrow_books(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Allocate available copies to competing borrow requests."""
    outcomes = _run_handler(
        handlers.BORROW_BOOKS, spark, data_dir, store, today
    ).outcomes
    return outcomes.select("seq", "result", "reason", "borrow_id", "due_date")


def return_books(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Process returns of Borrowed loans: close them, restock, charge fines and mark other past-due loans Overdue."""
    outcomes = _run_handler(
        handlers.RETURN_BOOKS, spark, data_dir, store, today
    ).outcomes
    return outcomes.select(
        "seq",
        "borrow_id",
        "result",
        "reason",
        F.col("fine_amount").cast(TEXT).alias("fine_text"),
    )


def return_books_allow_overdue(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Process returns, including Overdue loans, so that every late return is restocked and fined."""
    outcomes = _run_handler(
        handlers.RETURN_BOOKS_ALLOW_OVERDUE, spark, data_dir, store, today
    ).outcomes
    return outcomes.select(
        "seq", "borrow_id", "result", "reason", "fine_amount", "fine_id"
    )


def pay_fines(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Settle fines in full from payment requests."""
    outcomes = _run_handler(handlers.PAY_FINES, spark, data_dir, store, today).outcomes
    paid_date = F.when(F.col("reason") == OK, F.col("business_date")).alias("paid_date")
    return outcomes.select(
        "seq", "fine_id", "result", "reason", "fine_amount", "was_paid", paid_date
    )


def mark_overdue(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Mark every past-due Borrowed loan as Overdue. Returns all loans with a `changed` flag."""
    published = batches.run_overdue_sweep(_base(spark, data_dir, store), today)
    tables = Tables.in_snapshot(published)
    open_loans = flag_matches(
        tables.open_loans, published.read(batches.LAST_SWEEP), "borrow_id", "changed"
    )
    return open_loans.unionByName(
        tables[CLOSED_LOANS].withColumn("changed", F.lit(False))
    )


def replay_all_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the tables by replaying the log of all nine request kinds. Returns each outcome with its related ids."""
    published = batches.run_log(
        _base(spark, data_dir, store), _load_requests(spark, data_dir)
    )
    return published.read(OUTCOME_LOG).select(
        "seq",
        "kind",
        "business_date",
        "result",
        "reason",
        "message",
        *PATH_IDS,
        "due_date",
        "fine_amount"
    )


def add_books(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Add books to the catalogue, rejecting those that violate its constraints."""
    change = _run_handler(handlers.ADD_BOOKS, spark, data_dir, store, today)
    return _join_outcomes_to_table(
        change, BOOKS, "result", "reason", "book_id", "isbn", "available_copies"
    )


def update_books(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Update the title, shelf and total copies of books, keeping the latest accepted edit for each book."""
    change = _run_handler(handlers.UPDATE_BOOKS, spark, data_dir, store, today)
    return _join_outcomes_to_table(
        change, BOOKS, "book_id", "result", "reason", *EDITED_BOOK_COLUMNS
    )


def delete_books(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Delete the requested books, rejecting requests for books with current or past loans."""
    outcomes = _run_handler(
        handlers.DELETE_BOOKS, spark, data_dir, store, today
    ).outcomes
    return outcomes.select("seq", "book_id", "result", "reason")


def delete_books_atomic(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Delete the requested books atomically. If any book is protected from deletion, none are deleted."""
    published = batches.run_bulk_deletion(
        _base(spark, data_dir, store), _load_requests(spark, data_dir)
    )
    return published.read(batches.LAST_BULK_DELETION)


def merge_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Merge interleaved book inserts, updates and deletes. Returns the final catalogue."""
    return _with_change_type(
        _run_handler(handlers.MERGE_CATALOG_CHANGES, spark, data_dir, store, today),
        BOOKS,
    )


def register_members(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Register members, rejecting duplicate emails and unknown membership types."""
    change = _run_handler(handlers.REGISTER_MEMBERS, spark, data_dir, store, today)
    return _join_outcomes_to_table(
        change, MEMBERS, "result", "reason", *MEMBERS.columns
    )


def update_members(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Update the name, contact details and active flag of members, keeping the latest accepted edit for each member."""
    change = _run_handler(handlers.UPDATE_MEMBERS, spark, data_dir, store, today)
    return _join_outcomes_to_table(
        change,
        MEMBERS,
        "member_id",
        "result",
        "reason",
        *EDITED_MEMBER_COLUMNS,
        "is_active"
    )


def deactivate_members(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Deactivate members so they can no longer borrow, keeping their records and history."""
    outcomes = _run_handler(
        handlers.DEACTIVATE_MEMBERS, spark, data_dir, store, today
    ).outcomes
    return outcomes.select("seq", "member_id", "result", "reason", "was_active")


def merge_member_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Merge interleaved registrations, updates and deactivations. Returns the final members table."""
    return _with_change_type(
        _run_handler(handlers.MERGE_MEMBER_CHANGES, spark, data_dir, store, today),
        MEMBERS,
    )


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Load multi-row inserts into the six tables, applying each batch atomically."""
    snapshot = _base(spark, data_dir, store)
    raw_df = _load_import_rows(spark, data_dir)
    return (
        batches.run_import(snapshot, raw_df, loading.load_batches, today)
        .read(batches.IMPORT_LOG)
        .drop("digest")
    )


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Load valid import rows and quarantine invalid ones with a rejection reason."""
    snapshot = _base(spark, data_dir, store)
    raw_df = _load_import_rows(spark, data_dir)
    return (
        batches.run_import(snapshot, raw_df, loading.load_rows, today)
        .read(batches.IMPORT_LOG)
        .drop("batch_id", "digest")
    )


def install_and_report(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    today: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Bootstrap a store, register the two views and write the eight standard reports."""
    return install(
        open_tables(spark, data_dir), store or scratch_path(spark, "store"), today
    )


def quarantine_orphans(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish all rows that satisfy referential integrity. Returns the quarantined rows with their causes."""
    return orphans.publish_without_orphans(
        spark, data_dir, store or scratch_path(spark, "store")
    )
