"""Sessionize the stream of per-keystroke searches.

Spark's built-in session windows require a watermark, which would drop late searches that can merge two
sessions. Instead, each micro-batch is merged with the stored sessions. These are partitioned by end date,
and partitions more than one gap before the batch's earliest search are neither read nor rewritten.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.schema import DATE, TEXT
from lendlake.scratch import materialize_with_metrics
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.searches import SEARCHES
from lendlake.streaming.runner import Stream

SESSIONS = "search_sessions"
COUNTED_SEARCHES = "counted_searches"
SESSION_GAP = timedelta(seconds=30)

_SESSION_SCHEMA = """terminal_id long, started_at timestamp_ntz, search_count long,
             last struct<searched_at: timestamp_ntz, search_id: long, term: string>"""


def read_sessions(snapshot: Snapshot) -> DataFrame:
    """Read the stored sessions, each with its final search term."""
    ended_at = F.col("last.searched_at").alias("ended_at")
    final_term = F.col("last.term").alias("final_term")
    return snapshot.read(SESSIONS, _SESSION_SCHEMA).select(
        "terminal_id", "started_at", ended_at, "search_count", final_term
    )


def fold_searches(
    stream: Stream, feed: str, pause: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Incrementally sessionize searches per terminal. An inactivity gap longer than `pause` starts a new session."""

    def process_batch(base: Snapshot, batch_df: DataFrame) -> Snapshot:
        new_searches_df, metrics = materialize_with_metrics(
            base.unseen(batch_df, "search_id", COUNTED_SEARCHES).dropDuplicates(
                ["search_id"]
            ),
            first_day=_to_date_string(F.min("searched_at") - F.lit(pause)),
        )
        partition_filter = _on_or_after(metrics["first_day"])
        merged_df = _merge_sessions(
            base.read(SESSIONS, _SESSION_SCHEMA, partition_filter).unionByName(
                _aggregate_by_time_slot(new_searches_df, pause)
            ),
            pause,
        )
        return base.publish(
            {
                SESSIONS: Write(
                    merged_df,
                    replaces=True,
                    section=_to_date_string(F.col("last.searched_at")),
                    only=partition_filter,
                ),
                COUNTED_SEARCHES: Write(new_searches_df.select("search_id")),
            }
        )

    terminal_searches_df = stream.read(feed, SEARCHES).filter(
        F.col("terminal_id").isNotNull()
    )
    return stream.start("session_stream", terminal_searches_df, process_batch)


def _to_date_string(timestamp: Column) -> Column:
    return timestamp.cast(DATE).cast(TEXT)


def _on_or_after(start_date: str | None) -> Callable[[str], bool]:
    return lambda day: start_date is not None and day >= start_date


def _aggregate_by_time_slot(searches_df: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate searches by terminal and time slot of length `pause`, which cannot span two sessions.

    This limits skew: even a high-traffic terminal produces at most one row per slot.
    """
    time_of_day = F.col("searched_at") - F.col("searched_at").cast(DATE).cast(
        "timestamp_ntz"
    )
    slot = F.floor(time_of_day.cast("decimal(12,6)") / pause.total_seconds())
    return (
        searches_df.groupBy(
            "terminal_id",
            F.col("searched_at").cast(DATE).alias("day"),
            slot.alias("slot"),
        )
        .agg(
            F.min("searched_at").alias("started_at"),
            F.count("*").alias("search_count"),
            F.max(F.struct("searched_at", "search_id", "term")).alias("last"),
        )
        .drop("day", "slot")
    )


def _merge_sessions(intervals_df: DataFrame, pause: timedelta) -> DataFrame:
    """Merge each terminal's search intervals that overlap or are at most `pause` apart."""
    terminal_window = Window.partitionBy("terminal_id").orderBy("started_at", "last")
    max_previous_end = F.max("last.searched_at").over(
        terminal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause", F.col("started_at") - max_previous_end > F.lit(pause)
        )
        .withColumn("session", F.count_if("after_pause").over(terminal_window))
        .groupBy("terminal_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("search_count").alias("search_count"),
            F.max("last").alias("last"),
        )
        .drop("session")
    )
