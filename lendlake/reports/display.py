"""Reports formatted for display, with human-readable dates, amounts and labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.labels import (
    format_date,
    format_boolean,
    format_lateness,
    format_money,
    format_text,
)
from lendlake.reports.circulation import dashboard
from lendlake.reports.fines import fine_details
from lendlake.reports.loans import overdue_report
from lendlake.reports.views import books_view, open_loans_view
from lendlake.tables import Tables


def format_loan_report(tables: Tables, today: date) -> DataFrame:
    """Format open loans with their dates and both long and short overdue labels."""
    return open_loans_view(tables, today).select(
        "borrow_id",
        "member_name",
        "book_title",
        format_date("borrow_date").alias("borrow_text"),
        format_date("due_date").alias("due_text"),
        format_lateness("days_overdue", " days").alias("overdue_text"),
        format_lateness("days_overdue", "d late").alias("late_text"),
    )


def format_overdue_report(tables: Tables, today: date) -> DataFrame:
    """Format the overdue report, preserving row order. A loan due today shows as "0 days", not "On time"."""
    return overdue_report(tables, today).select(
        "full_name",
        "email",
        format_text("phone").alias("phone_text"),
        "title",
        format_date("due_date").alias("due_text"),
        F.concat(format_text("days_overdue"), F.lit(" days")).alias("overdue_text"),
    )


def format_dashboard(tables: Tables, today: date) -> DataFrame:
    """Format the five dashboard metrics as strings, with unpaid fines in whole currency units."""
    metrics = dashboard(tables, today)
    formatted_cols = {name: format_text(name) for name in metrics.columns}
    return metrics.withColumns(
        formatted_cols | {"pending_fines": format_money("pending_fines", currency="")}
    )


def format_catalog_report(tables: Tables) -> DataFrame:
    """Format the catalogue with stock as "available/total" and no null values."""
    return books_view(tables).select(
        "book_id",
        "title",
        format_text("publish_year").alias("year_text"),
        F.concat_ws(
            "/", format_text("available_copies"), format_text("total_copies")
        ).alias("stock_text"),
        format_text("shelf_location").alias("shelf_text"),
        format_boolean(F.col("available_copies") > 0, "Available", "Unavailable").alias(
            "availability_text"
        ),
    )


def format_fines_report(tables: Tables) -> DataFrame:
    """Format fines with amounts in whole currency units, payment status and payment date."""
    return fine_details(tables).select(
        "fine_id",
        "full_name",
        "title",
        format_date("due_date").alias("due_text"),
        format_money("fine_amount").alias("amount_text"),
        format_boolean(F.col("paid_status"), "Paid", "Unpaid").alias("status_text"),
        format_date("paid_date").alias("paid_text"),
    )


def format_member_report(tables: Tables) -> DataFrame:
    """Format the member list with join dates and active status."""
    return tables.members.select(
        "member_id",
        "full_name",
        format_text("phone").alias("phone_text"),
        format_date("join_date").alias("joined_text"),
        format_boolean(F.col("is_active"), "Active", "Inactive").alias("status_text"),
    )
