"""Rank the most borrowed books per week from the stream of new loans."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.operators.frames import repartition_by_key, top_per_group, union_all
from lendlake.schema import BORROWINGS, DATE
from lendlake.scratch import materialize_with_metrics
from lendlake.snapshots import Snapshot, Write
from lendlake.streaming.runner import Stream

WEEKLY_CHART = "weekly_chart"
WEEKLY_LOANS = "weekly_loans"


def read_weekly_chart(snapshot: Snapshot) -> DataFrame:
    schema = "week_start date, book_rank int, book_id long, title string, times_borrowed long"
    return snapshot.read(WEEKLY_CHART, schema)


def track_weekly_top_books(
    stream: Stream, feed: str, books_df: DataFrame, top_n: int = 10
) -> StreamingQuery:
    """Maintain the `top_n` most borrowed books per week. Late-arriving loans always count toward their borrow week.

    Each micro-batch appends its loan counts per week and book to the store, and recomputes only the affected weeks.
    Weeks are never finalized, so as streaming state these counts would grow unbounded in a fixed number of partitions.
    """
    titles_df = books_df.select("book_id", "title")
    group_keys = ["week_start", "book_id"]

    def rank_top_books(df: DataFrame) -> DataFrame:
        return top_per_group(
            df,
            ["week_start"],
            [F.desc("times_borrowed"), "book_id"],
            top_n,
            "book_rank",
        )

    def process_batch(base: Snapshot, batch_df: DataFrame) -> Snapshot:
        week = F.col("week_start")
        counts_df = (
            repartition_by_key(batch_df, batch_df.count(), *group_keys)
            .groupBy(group_keys)
            .agg(F.count("*").alias("loans"))
        )
        new_counts_df, metrics = materialize_with_metrics(
            counts_df, size=F.count("*"), weeks=F.to_json(F.collect_set(week))
        )
        is_affected_week = (
            week.isin([F.lit(day).cast(DATE) for day in json.loads(metrics["weeks"])])
            | week.isNull()
        )
        existing_counts_df = base.read(WEEKLY_LOANS, new_counts_df.schema).filter(
            is_affected_week
        )

        row_count = metrics["size"] + existing_counts_df.count() + titles_df.count()
        partitioned_df = repartition_by_key(
            existing_counts_df.unionByName(new_counts_df), row_count, "book_id"
        )
        totals_df = partitioned_df.groupBy(group_keys).agg(
            F.sum("loans").alias("times_borrowed")
        )
        enriched_df = totals_df.join(
            repartition_by_key(titles_df, row_count, "book_id").distinct(), "book_id"
        )
        grouped_candidates = union_all(
            [read_weekly_chart(base), rank_top_books(enriched_df)]
        ).groupBy(*group_keys, "title")
        chart_df = rank_top_books(
            grouped_candidates.agg(F.max("times_borrowed").alias("times_borrowed"))
        )
        return base.publish(
            {
                WEEKLY_LOANS: Write(new_counts_df),
                WEEKLY_CHART: Write(chart_df, replaces=True),
            }
        )

    loans_df = stream.read(feed, BORROWINGS.struct).select(
        F.trunc("borrow_date", "week").alias("week_start"), "book_id"
    )
    return stream.start("chart_stream", loans_df, process_batch)
