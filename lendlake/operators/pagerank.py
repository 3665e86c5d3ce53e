"""Weighted PageRank that shuffles the links only once, regardless of the number of iterations."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.frames import tasks_for
from lendlake.operators.parcels import (
    EDGES_PER_BLOCK,
    Arrays,
    block_of,
    meet,
    places,
    receive,
    resident,
    send,
    sums,
)
from lendlake.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 100_000

_CONTRIBUTION_SCHEMA = "node long, amount double"


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` (an integer id) over `links` (source, target, weight).

    Scores start at 1. Dangling nodes distribute their score evenly across all nodes. Their total is the
    mass that was not propagated along a link, so it is one scalar per iteration and needs no extra pass.

    Links are partitioned into blocks by source, and each block emits one sum per target. A source with
    more than `links_per_task` links is salted across consecutive blocks.
    """
    spark = nodes.sparkSession
    node_count = nodes.count()
    links = links.select(
        F.col("source").cast("long"),
        F.col("target").cast("long"),
        F.col("weight").cast("double"),
    )
    num_blocks = tasks_for(spark, links.count(), EDGES_PER_BLOCK)
    required_salts = F.least(
        F.ceil(F.count("*") / links_per_task), F.lit(num_blocks)
    ).cast("int")
    source_stats = links.groupBy("source").agg(
        F.sum("weight").alias("hub_weight"), required_salts.alias("salts")
    )
    hubs = materialize(source_stats.filter(F.col("salts") > 1))
    base_block = block_of(num_blocks, "source")
    num_salts = F.coalesce("salts", F.lit(1))
    salted = (
        links.join(hubs, "source", "left")
        .fillna({"hub_weight": 0, "salts": 1})
        .dropna()
    )
    block_id = (base_block + F.pmod(F.hash("target"), num_salts)) % num_blocks
    # Pad each block with a zero contribution so it is processed even when none of its sources received any.
    padding = spark.range(num_blocks, numPartitions=1).select(
        "id", F.lit(0.0), F.col("id").cast("int")
    )

    with resident(send(salted, block_id, num_blocks)) as link_blocks:
        received, base_score = (
            links.select("source", "weight").toDF("node", "amount").limit(0),
            1.0,
        )
        for _ in range(iterations):
            with_salts = received.toDF("source", "amount").join(hubs, "source", "left")
            replicated = with_salts.select(
                "source",
                "amount",
                F.explode(F.sequence(base_block, base_block + num_salts - 1)).alias(
                    "place"
                ),
            )
            messages = send(
                replicated.union(padding), F.col("place") % num_blocks, num_blocks
            )
            contributions = meet(
                link_blocks,
                messages,
                partial(_compute_contributions, base_score, damping),
                _CONTRIBUTION_SCHEMA,
            )
            received, metrics = materialize_with_metrics(
                receive(
                    send(contributions, block_of(num_blocks, "node"), num_blocks),
                    _sum_contributions,
                    _CONTRIBUTION_SCHEMA,
                ),
                total=F.zeroifnull(F.sum("amount")),
            )
            base_score = 1 - damping * metrics["total"] / max(node_count, 1)
    node_totals = nodes.join(received, "node", "left")
    return node_totals.select(
        "node", (base_score + damping * F.zeroifnull("amount")).alias("score")
    )


def _compute_contributions(
    floor: float, damping: float, links: Arrays, received: Arrays
) -> list[np.ndarray]:
    """Compute one block's total contribution to each target. A source's score is floor + damping * amount."""
    sources, out_weights = sums(links["weight"], links["source"])
    amounts = np.bincount(
        places(received["source"], sources) + 1, received["amount"], len(sources) + 1
    )[1:]
    source_idx = places(links["source"], sources)
    transition_probs = links["weight"] / np.where(
        links["salts"] > 1, links["hub_weight"], out_weights[source_idx]
    )
    return sums(
        transition_probs * (floor + damping * amounts)[source_idx], links["target"]
    )


def _sum_contributions(parts: Arrays) -> list[np.ndarray]:
    return sums(parts["amount"], parts["node"])
