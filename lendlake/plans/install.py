"""Bootstrap a store with its tables, views and standard reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.frames import union_all
from lendlake.reports import catalog, fines, loans, members, popularity
from lendlake.reports.views import register_views
from lendlake.schema import TABLES
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.parquet import stage_all_tables
from lendlake.tables import Tables


def build_standard_reports(tables: Tables, today: date) -> dict[str, DataFrame]:
    return {
        "catalog_report": catalog.catalog_report(tables),
        "member_history": loans.member_history(tables),
        "overdue_report": loans.overdue_report(tables, today),
        "most_borrowed_titles": popularity.most_borrowed_titles(tables),
        "fine_summary": fines.fine_summary(tables),
        "repeat_borrowers": members.repeat_borrowers(tables),
        "never_borrowed": catalog.never_borrowed(tables),
        "below_average_stock": catalog.below_average_stock(tables),
    }


def install(source: Tables, store: str, today: date) -> DataFrame:
    """Load the tables into `store`, register the tables and views by name, and write the standard reports.

    Atomically overwrites the existing contents of the store, including its logs. Returns the
    row count of each table, view and report.
    """
    spark = source.spark
    staged = stage_all_tables(source, Snapshot.latest(spark, store).cleared())
    tables = Tables.in_snapshot(staged)
    reports = build_standard_reports(tables, today)
    published = staged.publish(
        {name: Write(df, replaces=True) for name, df in reports.items()}
    )
    views = register_views(tables, today)

    objects = [
        *[("table", name, spark.table(name)) for name in TABLES],
        *[("view", name, spark.table(name)) for name in views],
        *[("report", name, published.read(name)) for name in reports],
    ]
    return union_all(
        df.agg(
            F.lit(object_type).alias("object_type"),
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
        )
        for object_type, name, df in objects
    )
