"""Member lists and account statements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.loans import (
    days_overdue,
    is_open,
    is_past_due,
    to_money,
    calculate_fine,
)
from lendlake.reports.fines import fines_per_loan
from lendlake.tables import Tables


def list_members(tables: Tables) -> DataFrame:
    """Return all members sorted by name, without their addresses."""
    return tables.members.drop("address").orderBy(F.lower("full_name"), "member_id")


def active_members(tables: Tables) -> DataFrame:
    """Return active members (those eligible to borrow), sorted by name."""
    return list_members(tables).filter("is_active").select("member_id", "full_name")


def repeat_borrowers(tables: Tables) -> DataFrame:
    """Return the names of members with more than one loan. Identical names are not deduplicated."""
    repeat_loan_counts = (
        tables.borrowings.groupBy("member_id").count().filter(F.col("count") > 1)
    )
    return tables.members.join(repeat_loan_counts, "member_id", "left_semi").select(
        "full_name"
    )


def member_statements(tables: Tables, today: date) -> DataFrame:
    """Return each member's total, open and past-due loan counts, and their charged, unpaid and accruing fines."""
    member_totals = (
        tables.borrowings.join(fines_per_loan(tables), "borrow_id", "left")
        .withColumn("is_open", is_open())
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if("is_open").alias("open_loans"),
            F.count_if(F.col("is_open") & is_past_due(today)).alias("past_due_loans"),
            F.max("borrow_date").alias("last_borrow_date"),
            F.sum("total_fine").alias("total_fine"),
            F.sum("pending_fine").alias("pending_fine"),
            calculate_fine(
                F.sum(
                    F.when(F.col("is_open") & is_past_due(today), days_overdue(today))
                )
            ).alias("accruing_fine"),
        )
    )
    return tables.members.join(member_totals, "member_id", "left").select(
        "member_id",
        "full_name",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("loan_count", "open_loans", "past_due_loans")
        ],
        "last_borrow_date",
        *[
            to_money(name).alias(name)
            for name in ("total_fine", "pending_fine", "accruing_fine")
        ],
    )
