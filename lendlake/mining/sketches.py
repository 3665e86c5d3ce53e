"""Approximate aggregations using mergeable sketches, whose size does not grow with a group's row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import normalize_text
from lendlake.tables import Tables

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The count error is at most about 3 / TRACKED_TERMS of the total search count.
TRACKED_TERMS = 10_000


def approx_distinct_borrowers(tables: Tables) -> DataFrame:
    """Count loans and estimate distinct borrowers per category and month. A null month marks the all-time total."""
    monthly = (
        tables.borrowings.join(tables.books, "book_id")
        .groupBy("category_id", F.trunc("borrow_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg("member_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return monthly.groupingSets(
        [["category_id", "month_start"], ["category_id"]], "category_id", "month_start"
    ).agg(
        F.sum("loans").alias("loan_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrower_estimate"),
    )


def approx_loan_durations(tables: Tables) -> DataFrame:
    """Estimate the median and tail percentiles of loan duration in days, by member type and agreed loan length."""
    duration_days = F.datediff("return_date", "borrow_date")
    duration_stats = (
        tables.borrowings.filter(duration_days >= 0)
        .join(
            tables.members.select(
                "member_id", normalize_text("member_type").alias("member_type")
            ),
            "member_id",
        )
        .groupBy(
            "member_type", F.datediff("due_date", "borrow_date").alias("loan_length")
        )
        .agg(
            F.count("*").alias("loan_count"),
            F.percentile_approx(
                duration_days, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return duration_stats.withColumns(quantile_cols).drop("estimates")


def approx_frequent_searches(
    searches: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every term with at least `min_share` of non-blank searches. Terms just below it may also appear."""
    terms = (
        searches.select("search_id", F.lower(F.trim("term")).alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )
    threshold = max(min_share - 4 / TRACKED_TERMS, 1 / TRACKED_TERMS)
    top_terms = F.call_function(
        "approx_top_k", "term", F.lit(int(1 / threshold)), F.lit(TRACKED_TERMS)
    )
    return (
        terms.agg(top_terms.alias("leaders"), F.count("*").alias("searches"))
        .select(F.inline("leaders").alias("term", "search_estimate"), "searches")
        .filter(F.col("search_estimate") >= threshold * F.col("searches"))
        .drop("searches")
    )
