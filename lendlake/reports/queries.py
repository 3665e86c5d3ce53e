"""Named reports. `data_dir` is a store, or a directory that holds the tables as `<name>.parquet`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.reports import display, fines, members, popularity
from lendlake.schema import DEFAULT_BUSINESS_DATE
from lendlake.sources.parquet import open_tables

# One example per search pattern type: plain text, wildcard, literal %, character classes, accents and backslash.
EXAMPLE_TERMS = ("STONE", "the%of", "100[%]", "990-[^0-7]-_5", "études", "\\")


def list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members sorted by name, without their addresses."""
    return members.list_members(open_tables(spark, data_dir))


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members (those eligible to borrow)."""
    return members.active_members(open_tables(spark, data_dir))


def repeat_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of members with more than one loan."""
    return members.repeat_borrowers(open_tables(spark, data_dir))


def member_statements(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Return an account statement for every member."""
    return members.member_statements(open_tables(spark, data_dir), today)


def fines_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fine with its member, title and loan dates, unpaid first."""
    return fines.fines_ledger(open_tables(spark, data_dir))


def fine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and unpaid fines per member name."""
    return fines.fine_summary(open_tables(spark, data_dir))


def fine_aging(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Aggregate unpaid fines by member type and age bucket."""
    return fines.fine_aging(open_tables(spark, data_dir), today)


def assess_fines(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Calculate the fine for each past-due open loan as if returned today."""
    return fines.assess_fines(open_tables(spark, data_dir), today)


def most_borrowed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank borrowed titles by loan count."""
    return popularity.most_borrowed_titles(open_tables(spark, data_dir))


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank borrowed (title, author) pairs by loan count."""
    return popularity.popular_books(open_tables(spark, data_dir))


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most borrowed books per category, with their share of the category's loans."""
    return popularity.top_books_per_category(open_tables(spark, data_dir))


def format_loan_report(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Format open loans with readable dates and overdue labels."""
    return display.format_loan_report(open_tables(spark, data_dir), today)


def format_overdue_report(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Format the overdue report as a call list, with readable dates and days overdue."""
    return display.format_overdue_report(open_tables(spark, data_dir), today)


def format_dashboard(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Format the five dashboard metrics as strings."""
    return display.format_dashboard(open_tables(spark, data_dir), today)


def format_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the catalogue with stock and availability labels."""
    return display.format_catalog_report(open_tables(spark, data_dir))


def format_fines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format fines with amounts in whole currency units, readable dates and payment labels."""
    return display.format_fines_report(open_tables(spark, data_dir))


def format_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the member list with readable join dates and status labels."""
    return display.format_member_report(open_tables(spark, data_dir))
