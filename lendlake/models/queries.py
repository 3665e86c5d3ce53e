"""Named model runs. `data_dir` holds the tables and feeds as `<name>.parquet`.

The default dates hold out the latest loans so that predictions can be evaluated against actual outcomes.
Models are saved to `model_dir` if given, otherwise to scratch storage that lasts until the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.changes.handlers import prepare_requests
from lendlake.changes.outcomes import select_well_formed
from lendlake.models import demand, recommendations, segments
from lendlake.models.categories import CategoryModel
from lendlake.models.lateness import LatenessModel, is_late
from lendlake.schema import DEFAULT_BUSINESS_DATE
from lendlake.scratch import scratch_path
from lendlake.sources.parquet import open_tables, parquet_path
from lendlake.sources.requests import ADD_BOOK, read_requests


def predict_late_return(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    start: date = date(2024, 1, 1),
    due_by: date = date(2024, 3, 12),
) -> DataFrame:
    """Train on loans before `start` and predict the late-return probability of later loans due by `due_by`."""
    tables = open_tables(spark, data_dir)
    model = LatenessModel.learn(
        tables, start, model_dir or scratch_path(spark, "model")
    )
    holdout = tables.borrowings.filter(
        (F.col("borrow_date") >= start) & (F.col("due_date") <= due_by)
    )
    return model.score(tables, holdout).select(
        "borrow_id", is_late().alias("is_late"), "late_probability"
    )


def recommend_books(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 1)
) -> DataFrame:
    """Train on loans before `start` and recommend ten books that each member has not borrowed."""
    return recommendations.recommend_books(open_tables(spark, data_dir), before=start)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 28)
) -> DataFrame:
    """Forecast each category's daily loans for the two weeks from `start`."""
    return demand.forecast_category_demand(open_tables(spark, data_dir), start)


def suggest_book_category(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on the catalogue's titles and suggest a category for each newly submitted book."""
    model = CategoryModel.learn(
        open_tables(spark, data_dir), model_dir or scratch_path(spark, "model")
    )
    raw_requests = read_requests(spark, parquet_path(data_dir, "requests"))
    submitted_books = select_well_formed(
        prepare_requests(raw_requests, [ADD_BOOK], DEFAULT_BUSINESS_DATE), ADD_BOOK
    )
    suggestions = model.suggest(submitted_books)
    return suggestions.select(
        "seq", F.col("category_id").alias("sent_category_id"), "suggested_category_id"
    )


def segment_members(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Cluster members into five segments by borrowing frequency, recency and punctuality."""
    return segments.segment_members(open_tables(spark, data_dir), today)
