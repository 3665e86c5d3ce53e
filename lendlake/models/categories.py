"""Predict a book's category from the words in its title."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import normalize_text
from lendlake.operators.frames import union_all
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize_with_metrics
from lendlake.tables import Tables

# Smoothing weight of a word's per-category frequency relative to its catalogue-wide frequency.
OWN_USAGE_WEIGHT = 1.0

# Sentinel token added to every title. Only the most frequent category has a row for it, making it the fallback.
_ANY_TITLE = ""


def _explode_title_words(title: Column) -> Column:
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.explode(F.array_union(words, F.lit([_ANY_TITLE]))).alias("word")


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier stored as a table of weights per word and category, keeping the vocabulary distributed.

    Each category's word frequencies are smoothed with the catalogue-wide frequencies. A word therefore
    contributes equally to every category it never appears in, so those pairs need no rows.
    """

    evidence: DataFrame

    @classmethod
    def learn(cls, tables: Tables, model_dir: str) -> Self:
        """Train on all books with a valid category and save the model to `model_dir`, which must not exist."""
        books = tables.books.join(tables.categories, "category_id", "left_semi")
        is_word = F.col("word") != _ANY_TITLE
        word_counts, metrics = materialize_with_metrics(
            books.select("category_id", _explode_title_words(normalize_text("title")))
            .groupBy("word", "category_id")
            .count(),
            words=F.sum("count"),
        )
        category_stats = word_counts.groupBy("category_id").agg(
            F.sum("count").alias("category_words"),
            F.log(F.max(F.when(~is_word, F.col("count")))).alias("prior"),
        )
        word_freqs = (
            word_counts.filter(is_word)
            .groupBy("word")
            .agg((F.sum("count") / metrics["words"]).alias("overall"))
        )
        lift = F.col("count") / F.col("category_words") / F.col("overall")
        weights = join_summary(
            word_counts.join(word_freqs, "word"),
            category_stats,
            ["category_id"],
            "inner",
        ).withColumn("weight", F.log1p(OWN_USAGE_WEIGHT * lift))
        top_category = category_stats.orderBy(F.desc("prior"), "category_id").limit(1)
        fallback = top_category.withColumns(
            {"word": F.lit(_ANY_TITLE), "weight": F.lit(0.0)}
        )
        union_all([weights, fallback]).select(
            "word", "category_id", "prior", "weight"
        ).write.parquet(model_dir)
        return cls.load(tables.spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(spark.read.parquet(model_dir))

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add `suggested_category_id`, predicted from each row's `title` only."""
        with_title_key = df.withColumn("title_key", normalize_text("title"))
        predictions = (
            with_title_key.select("title_key")
            .distinct()
            .select("title_key", _explode_title_words(F.col("title_key")))
            .join(self.evidence, "word")
            .groupBy("title_key", "category_id")
            .agg(F.round(F.max("prior") + F.sum("weight"), 9).alias("score"))
            .groupBy("title_key")
            .agg(
                F.min_by("category_id", F.struct(-F.col("score"), "category_id")).alias(
                    "suggested_category_id"
                )
            )
        )
        return join_summary(with_title_key, predictions, ["title_key"]).drop(
            "title_key"
        )
