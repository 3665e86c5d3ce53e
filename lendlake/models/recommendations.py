"""Book recommendations based on each member's category preferences and on global popularity.

This is a mixture model. With probability TASTE_WEIGHT, a member's next book is drawn from a category
weighted by their borrowing history, and otherwise from the whole catalogue. In both cases books are
weighted by reader count. The best candidates are therefore at the top of the popularity rankings
(`chart`) relevant to the member, which avoids scoring every member against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.frames import top_per_group, union_all
from lendlake.operators.lookups import join_summary
from lendlake.operators.running import number_rows
from lendlake.scratch import materialize, materialize_with_count
from lendlake.tables import Tables

TASTE_WEIGHT = 0.7

# Key of the global ranking. Each book is ranked both globally and within its category.
_ALL_BOOKS = "all"


def recommend_books(tables: Tables, before: date, top_n: int = 10) -> DataFrame:
    """Recommend `top_n` unread books to each active member with a loan dated earlier than `before`.

    `score` is the probability that the model assigns to the book.
    """
    loans = (
        tables.borrowings.filter(F.col("borrow_date") < before)
        .select("member_id", "book_id")
        .distinct()
    )
    interactions, interaction_count = materialize_with_count(
        loans.join(tables.members, "member_id")
        .join(tables.books, "book_id")
        .select("member_id", "is_active", "book_id", "category_id")
    )
    exploded_interactions = interactions.withColumn(
        "chart",
        F.explode(F.array(F.col("category_id").cast("string"), F.lit(_ALL_BOOKS))),
    )
    rankings = _rank_books_by_popularity(exploded_interactions)
    history = exploded_interactions.filter("is_active").select(
        "member_id", "chart", "book_id"
    )

    category_weight = TASTE_WEIGHT * F.col("taste") / F.col("chart_readers")
    score = F.col("readers") * (
        category_weight + (1 - TASTE_WEIGHT) / max(interaction_count, 1)
    )
    candidates = (
        _candidate_ranks(
            _member_preferences(history),
            history.join(rankings, ["chart", "book_id"]),
            top_n,
        )
        .join(rankings, ["chart", "place"])
        .groupBy("member_id", "book_id")
        .agg(F.max(score).alias("score"))
    )
    recommendations = top_per_group(
        candidates, ["member_id"], [F.desc("score"), "book_id"], top_n, "book_rank"
    )
    return recommendations.select("member_id", "book_rank", "book_id", "score")


def _rank_books_by_popularity(interactions: DataFrame) -> DataFrame:
    reader_counts = interactions.groupBy("chart", "book_id").agg(
        F.count("*").alias("readers")
    )
    ranked = number_rows(
        reader_counts, ["chart"], [F.desc("readers"), "book_id"], "place"
    )
    totals = interactions.groupBy("chart").agg(F.count("*").alias("chart_readers"))
    return materialize(join_summary(ranked, totals, ["chart"], "inner"))


def _member_preferences(history: DataFrame) -> DataFrame:
    """Count `books_read` per member and ranking. `taste` is its fraction of their total, or 0 for the global ranking."""
    read_counts = history.groupBy("member_id", "chart").agg(
        F.count("*").alias("books_read")
    )
    is_global = F.col("chart") == _ALL_BOOKS
    # The window is safe from skew: a member has one row per category, regardless of their loan count.
    total_read = F.max("books_read").over(Window.partitionBy("member_id"))
    return materialize(
        read_counts.withColumn(
            "taste", F.when(is_global, 0.0).otherwise(F.col("books_read") / total_read)
        )
    )


def _candidate_ranks(
    preferences: DataFrame, ranked_history: DataFrame, top_n: int
) -> DataFrame:
    """Return candidate ranks per member and ranking that cover the member's first `top_n` unread books.

    Each of those books is at most `top_n` ranks below the top, or below a book that the member has read.
    """
    join_keys = ["member_id", "chart"]
    top_read_ranks = ranked_history.join(preferences, join_keys).filter(
        F.col("place") <= F.col("books_read") + top_n
    )
    candidates = union_all(
        [preferences.withColumn("place", F.lit(0)), top_read_ranks]
    ).select(
        *join_keys,
        "taste",
        "books_read",
        F.posexplode(F.sequence("place", F.col("place") + top_n)).alias(
            "offset", "place"
        )
    )
    return (
        candidates.filter(F.col("place") <= F.col("books_read") + top_n)
        .groupBy(*join_keys, "taste", "place")
        .agg(F.min("offset").alias("offset"))
        .filter(F.col("offset") > 0)
    )
