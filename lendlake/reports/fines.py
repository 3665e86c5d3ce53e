"""Reports on fines: per-fine details, totals by member name and aging."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.loans import (
    DAILY_FINE,
    days_overdue,
    to_money,
    try_cast_fine,
    calculate_fine,
    unpaid_amount,
)
from lendlake.functions.logic import first_matching_name
from lendlake.functions.text import normalize_text
from lendlake.reports.loans import with_member_and_book
from lendlake.tables import Tables

UNKNOWN = "unknown"


def _fine_totals(fines: DataFrame, group_key: str) -> DataFrame:
    return fines.groupBy(group_key).agg(
        to_money(F.sum("fine_amount")).alias("total_fine"),
        to_money(F.sum(unpaid_amount())).alias("pending_fine"),
    )


def fines_per_loan(tables: Tables) -> DataFrame:
    """Return total and unpaid fines per loan. Joins to loans without fan-out, even if a loan was fined twice."""
    return _fine_totals(tables.fines, "borrow_id")


def fines_per_member(tables: Tables) -> DataFrame:
    """Return total and unpaid fines for each member id with at least one fine."""
    return _fine_totals(tables.fines.join(tables.borrowings, "borrow_id"), "member_id")


def fine_details(tables: Tables) -> DataFrame:
    """Return every fine with its member, title and loan dates, unordered."""
    return with_member_and_book(
        tables, tables.fines.join(tables.borrowings, "borrow_id")
    ).select(
        "fine_id",
        "full_name",
        "title",
        "fine_amount",
        "paid_status",
        "paid_date",
        "borrow_date",
        "due_date",
    )


def fines_ledger(tables: Tables) -> DataFrame:
    """Return details of all fines, sorted unpaid first, then newest first."""
    return fine_details(tables).orderBy("paid_status", F.desc("fine_id"))


def fine_summary(tables: Tables) -> DataFrame:
    """Return total and unpaid fines per normalized member name.

    Members with the same name are grouped under the lexicographically smallest spelling.
    """
    return (
        fines_per_member(tables)
        .join(tables.members, "member_id")
        .groupBy(normalize_text("full_name").alias("name_key"))
        .agg(
            F.min("full_name").alias("full_name"),
            to_money(F.sum("total_fine")).alias("total_fine"),
            to_money(F.sum("pending_fine")).alias("pending_fine"),
        )
        .drop("name_key")
    )


def fine_aging(tables: Tables, today: date) -> DataFrame:
    """Aggregate unpaid fines by member type and age bucket (days since the return date)."""
    age = F.datediff(F.lit(today), "return_date")
    age_bucket = first_matching_name(
        {
            "0-30": age <= 30,
            "31-90": age <= 90,
            "91-365": age <= 365,
            "366+": age > 365,
        },
        UNKNOWN,
    )
    per_member = (
        tables.fines.filter(~F.col("paid_status"))
        .join(tables.borrowings, "borrow_id", "left")
        .groupBy("member_id", age_bucket.alias("age_band"))
        .agg(F.count("*").alias("fines"), F.sum("fine_amount").alias("amount"))
    )
    return (
        per_member.join(tables.members, "member_id", "left")
        .groupBy(
            F.coalesce(normalize_text("member_type"), F.lit(UNKNOWN)).alias(
                "member_type"
            ),
            "age_band",
        )
        .agg(
            F.sum("fines").alias("fine_count"),
            to_money(F.sum("amount")).alias("pending_fine"),
        )
    )


def assess_fines(tables: Tables, today: date, rate: Decimal = DAILY_FINE) -> DataFrame:
    """Calculate the fine for each past-due open loan as if returned today. The amount is null on overflow."""
    days_late = days_overdue(today)
    return tables.open_loans.filter(F.col("due_date") < F.lit(today)).select(
        "borrow_id",
        days_late.alias("days_late"),
        try_cast_fine(calculate_fine(days_late, rate)).alias("fine_amount"),
    )
