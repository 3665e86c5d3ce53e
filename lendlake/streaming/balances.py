"""Compute members' fine balances from the fine and payment streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.loans import to_money, unpaid_amount
from lendlake.operators.frames import union_all
from lendlake.operators.lookups import flag_matches
from lendlake.schema import FINES
from lendlake.scratch import materialize
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.requests import PAY, REQUESTS_SCHEMA, is_kind
from lendlake.streaming.runner import Stream

BALANCES = "fine_balances"
# Append-only datasets: fines that arrived unpaid before any matching payment, and fine IDs referenced by payments.
AWAITED_FINES = "awaited_fines"
PAID_FINE_IDS = "paid_fine_ids"

_AMOUNT_COLUMNS = ("total_fine", "collected_fine", "pending_fine")


def read_balances(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(
        BALANCES,
        ", ".join(
            ["member_id long", *[f"{name} decimal(18,2)" for name in _AMOUNT_COLUMNS]]
        ),
    )


def track_balances(
    stream: Stream, fines_feed: str, requests_feed: str, loans_df: DataFrame
) -> StreamingQuery:
    """Incrementally update each member's total, collected and pending fines.

    New fines are matched against earlier payments, and a fine's first payment against earlier fines, so
    arrival order does not matter. Each micro-batch writes only its own rows and the affected balances.
    """

    def process_batch(base: Snapshot, batch_df: DataFrame) -> Snapshot:
        is_fine = F.col("fine_amount").isNotNull()
        owed = F.col("owed")
        fines_df = batch_df.filter(is_fine).join(
            loans_df.select("borrow_id", "member_id"), "borrow_id"
        )
        event_dfs = [
            fines_df.withColumn("owed", unpaid_amount()),
            batch_df.filter(~is_fine).withColumn("pays", F.lit(True)),
        ]
        fine_aggs = [
            F.max(name).alias(name)
            for name in ("member_id", "fine_amount", "owed", "pays")
        ]
        per_fine_df = (
            union_all(event_dfs)
            .groupBy("fine_id")
            .agg(*fine_aggs)
            .fillna({"pays": False})
        )
        per_fine_df = materialize(
            flag_matches(
                per_fine_df,
                base.read(PAID_FINE_IDS, "fine_id long"),
                "fine_id",
                "was_paid",
            )
        )

        awaiting_payment_df = base.read(
            AWAITED_FINES, "fine_id long, member_id long, owed decimal(8,2)"
        )
        first_payments_df = per_fine_df.filter(
            F.col("pays") & ~F.col("was_paid")
        ).select("fine_id")
        is_settled = F.col("pays") | F.col("was_paid")
        amount_cols = "fine_amount", F.when(is_settled, owed), F.when(~is_settled, owed)
        charged_df = per_fine_df.filter(is_fine).select("member_id", *amount_cols)
        collected_df = awaiting_payment_df.join(first_payments_df, "fine_id").select(
            "member_id", F.lit(None), owed, -owed
        )
        deltas_df = charged_df.union(collected_df).toDF("member_id", *_AMOUNT_COLUMNS)
        affected_balances_df = read_balances(base).join(
            deltas_df.select("member_id").distinct(), "member_id", "left_semi"
        )
        balance_aggs = [to_money(F.sum(name)).alias(name) for name in _AMOUNT_COLUMNS]
        updated_balances_df = (
            affected_balances_df.union(deltas_df)
            .groupBy("member_id")
            .agg(*balance_aggs)
        )
        return base.publish(
            {
                BALANCES: Write(updated_balances_df, key="member_id"),
                AWAITED_FINES: Write(
                    per_fine_df.filter(owed.isNotNull() & ~is_settled).select(
                        awaiting_payment_df.columns
                    )
                ),
                PAID_FINE_IDS: Write(first_payments_df),
            }
        )

    payments_df = stream.read(requests_feed, REQUESTS_SCHEMA).filter(
        is_kind(PAY) & F.col("fine_id").isNotNull()
    )
    events_df = union_all(
        [stream.read(fines_feed, FINES.struct), payments_df.select("fine_id")]
    )
    return stream.start("balance_stream", events_df, process_batch)
