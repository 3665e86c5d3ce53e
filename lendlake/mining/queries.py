"""Named pattern mining queries. `data_dir` holds the tables and feeds as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.mining import households, sketches
from lendlake.sources.parquet import open_tables, parquet_path


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per category, by month and over all time."""
    return sketches.approx_distinct_borrowers(open_tables(spark, data_dir))


def approx_loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan duration percentiles by member type and agreed loan length."""
    return sketches.approx_loan_durations(open_tables(spark, data_dir))


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by a shared phone or address, with each household's unpaid fines."""
    return households.member_households(open_tables(spark, data_dir))
