"""First-come, first-served conflict resolution for all-or-nothing claims on items."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.components import connected_components
from lendlake.operators.frames import union_all
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize, materialize_with_count


def find_losing_claimants(claims: DataFrame) -> DataFrame:
    """Return the claimants that need an item already allocated to an earlier claimant.

    `claims` has the columns `claimant`, a number that defines the order, and `item`. A losing claimant
    is allocated nothing, so its other items remain available to later claimants.

    In each iteration, every claimant that ranks first for all its items wins, and later claimants of
    those items lose. This resolves everything except chains of overlapping claims, which would shrink
    by only one link per iteration. The remaining contested claims are therefore sorted by conflict
    group and range partitioned, and the partitions are scanned in parallel. A group that spans
    several partitions needs one iteration per partition.
    """
    loser_dfs = []
    while True:
        contested = materialize(_find_contested_claims(claims))
        blocked = (
            contested.filter(F.col("claimant") != F.col("ahead"))
            .select("claimant", "ahead")
            .distinct()
        )
        unresolved = blocked.select(F.col("claimant").alias("ahead")).distinct()
        blocked_by_winner = join_summary(blocked, unresolved, ["ahead"], "left_anti")
        loser_dfs.append(materialize(blocked_by_winner.select("claimant").distinct()))

        claims, remaining_count = materialize_with_count(
            _find_contested_claims(
                contested.join(loser_dfs[-1], "claimant", "left_anti")
            )
        )
        if not remaining_count:
            return union_all(loser_dfs)
        conflict_groups = connected_components(claims.select("claimant", "ahead")).toDF(
            "claimant", "group"
        )
        sorted_claims = claims.join(conflict_groups, "claimant").orderBy(
            "group", "claimant"
        )
        loser_dfs.append(
            materialize(
                sorted_claims.mapInArrow(_find_partition_losers, "claimant long")
            )
        )
        claims = claims.join(loser_dfs[-1], "claimant", "left_anti")


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on items with multiple claimants, with each item's earliest claimant in `ahead`."""
    item_stats = claims.groupBy("item").agg(
        F.min("claimant").alias("ahead"), F.count("*").alias("queue")
    )
    contested_items = item_stats.filter(F.col("queue") > 1).drop("queue")
    return join_summary(
        claims.select("claimant", "item"), contested_items, ["item"], "inner"
    )


def _find_partition_losers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the losing claimants in one sorted partition, skipping any whose outcome depends on earlier partitions."""
    allocated_items = set()
    unresolved_items = set()
    seen_claimants = set()
    losers = []
    for claimant, claims in groupby(
        (claim for batch in batches for claim in batch.to_pylist()),
        itemgetter("claimant"),
    ):
        first_claimant_by_item = {claim["item"]: claim["ahead"] for claim in claims}
        seen_claimants.add(claimant)
        if not allocated_items.isdisjoint(first_claimant_by_item):
            losers.append(claimant)
        elif unresolved_items.isdisjoint(
            first_claimant_by_item
        ) and seen_claimants.issuperset(first_claimant_by_item.values()):
            allocated_items.update(first_claimant_by_item)
        else:
            unresolved_items.update(first_claimant_by_item)
    yield pa.record_batch({"claimant": pa.array(losers, pa.int64())})
