"""Batch jobs that ingest one feed into a store.

Each job publishes the changed tables, the issued ids and its outcome log as one snapshot, and skips
records that are already in that log. This makes jobs idempotent: rerunning after an interruption or
with an overlapping feed applies nothing twice.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.changes.catalog import delete_all_or_none
from lendlake.changes.effects import mark_overdue
from lendlake.changes.handlers import (
    Handler,
    get_business_date_starts,
    prepare_all_requests,
)
from lendlake.changes.loading import LOADED
from lendlake.changes.outcomes import OUTCOME_LOG, build_outcome_writes
from lendlake.changes.replay import circulate, replay
from lendlake.functions.logic import step_function
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize, scratch_scope
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.requests import CIRCULATION_KINDS, KINDS, is_kind
from lendlake.tables import Change, Tables

# Audit datasets written by these jobs.
IMPORT_LOG = "import_outcomes"
QUARANTINED_IMPORTS = "quarantined_imports"
LAST_SWEEP = "last_sweep"
LAST_BULK_DELETION = "last_bulk_deletion"


def run_requests(
    snapshot: Snapshot, raw_df: DataFrame, handler: Handler, today: date
) -> Snapshot:
    """Process the raw requests that match the handler's kinds for a single business date."""
    with scratch_scope(snapshot.spark):
        tables, outcomes = handler.apply(
            Tables.in_snapshot(snapshot),
            snapshot.unseen(raw_df, "seq", OUTCOME_LOG),
            today,
        )
        return tables.publish(snapshot, build_outcome_writes(outcomes))


def run_circulation(snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
    """Process the borrows, returns and payments in a multi-day log, leaving other request kinds to other jobs."""
    return _run_log(
        snapshot,
        raw_df.filter(is_kind(*CIRCULATION_KINDS)),
        CIRCULATION_KINDS,
        circulate,
    )


def run_log(snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
    """Process every request in a multi-day log. Requests of an unknown kind are rejected as malformed."""
    return _run_log(snapshot, raw_df, KINDS, replay)


def _run_log(
    snapshot: Snapshot,
    raw_df: DataFrame,
    kinds: Collection[str],
    apply_fn: Callable[[Tables, DataFrame], Change],
) -> Snapshot:
    """Apply the unprocessed requests and store the latest business date as a high-water mark."""
    last_business_date = date.fromisoformat(
        snapshot.marks.get("business_date", date.min.isoformat())
    )
    unprocessed = snapshot.unseen(raw_df, "seq", OUTCOME_LOG)
    date_starts = get_business_date_starts(unprocessed, not_before=last_business_date)
    last_business_date = date_starts[-1][1] if date_starts else last_business_date
    with scratch_scope(snapshot.spark):
        requests = prepare_all_requests(
            unprocessed, kinds, step_function(F.col("seq"), date_starts)
        )
        tables, outcomes = apply_fn(Tables.in_snapshot(snapshot), requests)
        return tables.publish(
            snapshot,
            build_outcome_writes(outcomes),
            business_date=last_business_date.isoformat(),
        )


def run_import(
    snapshot: Snapshot,
    raw_df: DataFrame,
    load_fn: Callable[[Tables, DataFrame, date], Change],
    today: date,
) -> Snapshot:
    """Load import rows and quarantine the rejected ones with their payload and error.

    Row and batch numbers may restart in each file, so a row is a duplicate only if it matches a logged row
    in every column. A rejected row is retried if its batch is resubmitted with other rows corrected.
    """
    with scratch_scope(snapshot.spark):
        incoming = raw_df.withColumn(
            "digest", F.md5(F.to_json(F.struct("batch_id", "target_table", "payload")))
        )
        pending = (
            materialize(_filter_new_import_rows(incoming, snapshot.read(IMPORT_LOG)))
            if IMPORT_LOG in snapshot
            else incoming
        )
        tables, outcomes = load_fn(
            Tables.in_snapshot(snapshot), pending.select(raw_df.columns), today
        )
        outcomes = outcomes.join(
            pending.select("row_no", "payload", "digest"), "row_no"
        )
        rejected = outcomes.filter(F.col("outcome") != LOADED).drop("new_id", "digest")
        # Write the logs sequentially: for in-memory rows, concurrent writes would share the same `to_json` writer.
        staged = snapshot.stage({QUARANTINED_IMPORTS: Write(rejected)})
        return tables.publish(
            staged, {IMPORT_LOG: Write(outcomes.drop("fault", "payload"))}
        )


def _filter_new_import_rows(incoming: DataFrame, log_df: DataFrame) -> DataFrame:
    load_status = log_df.groupBy("row_no", "digest").agg(
        F.bool_or(F.col("outcome") == LOADED).alias("was_loaded")
    )
    with_status = incoming.join(load_status, ["row_no", "digest"], "left")
    changed_batches = (
        with_status.filter(F.col("was_loaded").isNull()).select("batch_id").distinct()
    )
    not_loaded = with_status.filter(~F.col("was_loaded").eqNullSafe(True))
    return join_summary(not_loaded, changed_batches, ["batch_id"], "left_semi").select(
        incoming.columns
    )


def run_overdue_sweep(snapshot: Snapshot, today: date) -> Snapshot:
    """Mark every past-due Borrowed loan as Overdue and record which loans were updated."""
    tables, updated_loans = mark_overdue(Tables.in_snapshot(snapshot), today)
    return tables.publish(snapshot, {LAST_SWEEP: Write(updated_loans, replaces=True)})


def run_bulk_deletion(snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
    """Delete the requested books atomically and record the outcome for each."""
    with scratch_scope(snapshot.spark):
        tables, outcomes = delete_all_or_none(Tables.in_snapshot(snapshot), raw_df)
        return tables.publish(
            snapshot, {LAST_BULK_DELETION: Write(outcomes, replaces=True)}
        )
