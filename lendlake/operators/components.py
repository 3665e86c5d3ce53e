"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize, materialize_with_count

PASSES_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (two id columns) with its `component`, the smallest reachable id.

    Each pass maps every node to the lowest-ordered node among itself and its neighbours, until no edges remain.
    The first passes order by id, which contracts any star. Later passes order by a reseeded hash, which removes
    a constant fraction of the nodes in any graph, so even a long chain needs only O(log n) passes.
    """
    edges, root_mappings = edges.toDF("a", "b"), []
    for pass_number in count():
        min_endpoint = F.when(
            _priority("a", pass_number) < _priority("b", pass_number), F.col("a")
        ).otherwise(F.col("b"))
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("target")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min_by("target", _priority("target", pass_number)).alias("root")
            )
        )
        root_mappings.append(mapping)
        for node_col in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(node_col, "merged"), node_col)
                .drop(node_col)
                .withColumnRenamed("merged", node_col)
            )
        remaining = edges.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b"), F.greatest("a", "b")
        )
        edges, edge_count = materialize_with_count(remaining.toDF("a", "b").distinct())
        if not edge_count:
            break

    roots = root_mappings[-1]
    for mapping in reversed(root_mappings[:-1]):
        resolved = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
    if len(root_mappings) <= PASSES_BY_ID:
        return roots.toDF("node", "component")
    roots = materialize(roots)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return join_summary(roots, component_ids, ["root"], "inner").drop("root")


def _priority(node_col: str, pass_number: int) -> Column:
    return (
        F.col(node_col)
        if pass_number < PASSES_BY_ID
        else F.xxhash64(F.lit(pass_number), node_col)
    )
