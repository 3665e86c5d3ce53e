"""Level-wise frequent itemset mining from the occurrences of smaller itemsets (Zaki, 2000).

Unlike Spark's FP-growth, this keeps the list of frequent items distributed and never collects a
group into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.cooccurrence import class_pairs, promising_pairs
from lendlake.operators.frames import union_all
from lendlake.operators.giants import Split, split_off_giants
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize, materialize_with_count

LARGE_GROUP_SIZE = 200


def find_frequent_itemsets(
    memberships: DataFrame, min_support: int, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return each sorted set of two or more `items` that occurs in at least `min_support` groups, with its `support`.

    `memberships` must have distinct (`group`, `item`) rows and should be cheap to read twice. Itemsets are built
    in ascending order of item frequency, so a hot item never prefixes a large number of them. An itemset is extended
    only by an item that forms a frequent pair with its last item, and only in the groups where that pair occurs.
    """
    pairs = materialize(
        _find_frequent_pairs(
            split_off_giants(memberships, min_support, large_group_size), min_support
        )
    )
    occurrences = pairs.select(
        "group",
        F.array("item").alias("head"),
        F.col("partner").alias("item"),
        "support",
    )
    levels, found = [occurrences], True
    while found:
        siblings = occurrences.select("group", "head", F.col("item").alias("partner"))
        extended = occurrences.join(pairs, ["group", "item"]).join(
            siblings, ["group", "head", "partner"], "left_semi"
        )
        extended_prefix = F.array_append("head", F.col("item"))
        candidates = extended.select("group", extended_prefix, "partner").toDF(
            "group", "head", "item"
        )
        support_counts = candidates.groupBy("head", "item").agg(
            F.count("*").alias("support")
        )
        frequent = support_counts.filter(F.col("support") >= min_support)
        occurrences, found = materialize_with_count(
            join_summary(candidates, frequent, ["head", "item"], "inner")
        )
        levels.append(occurrences)
    items = F.sort_array(F.array_append("head", F.col("item")))
    return union_all(levels).select(items.alias("items"), "support").distinct()


def _find_frequent_pairs(split: Split, min_support: int) -> DataFrame:
    """Return one row per frequent pair and `group` containing it, with its `support`. `item` is the rarer of the two."""
    pair_keys = ["item", "partner"]
    cooccurrences = materialize(promising_pairs(split.ordinary, min_support))
    pair_counts = split.with_shared_giants(cooccurrences.groupBy(pair_keys).count())
    support_counts = pair_counts.select(
        *pair_keys, (F.col("count") + F.col("giant")).alias("support")
    )
    if split.giant_count >= min_support:
        ranked = split.items.select(
            "class", "item", F.struct("support", "item").alias("rank")
        )
        item_pairs = class_pairs(split, min_support).join(ranked, "class")
        item_pairs = item_pairs.join(
            ranked.toDF("partner_class", "partner", "partner_rank"), "partner_class"
        )
        large_group_support = item_pairs.filter(
            F.col("rank") < F.col("partner_rank")
        ).select(*pair_keys, "shared")
        support_counts = (
            support_counts.union(large_group_support)
            .groupBy(pair_keys)
            .agg(F.max("support").alias("support"))
        )

    frequent = materialize(support_counts.filter(F.col("support") >= min_support))
    large_group_items = split.giant.select("group", "item")
    large_group_pairs = frequent.join(large_group_items, "item").join(
        large_group_items.toDF("group", "partner"), ["group", "partner"], "left_semi"
    )
    return cooccurrences.join(frequent, pair_keys).unionByName(large_group_pairs)
