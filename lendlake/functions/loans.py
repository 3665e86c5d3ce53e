"""Column expressions for loan status, overdue days and fines."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.text import is_one_of
from lendlake.schema import AMOUNT, BORROWED, LOAN_STATES, OVERDUE, RETURNED, TOTAL

# The fine per overdue day, and the largest fine that the fines table can hold.
DAILY_FINE = Decimal("10.00")
MAX_FINE = Decimal("999999.99")


def has_status(*states: str) -> Column:
    """Match any of `states`. Excluding the canonical spellings of the other states enables predicate pushdown."""
    other_states = [state for state in LOAN_STATES if state not in states]
    return ~F.col("status").isin(other_states) & is_one_of("status", states)


def is_open() -> Column:
    return has_status(BORROWED, OVERDUE)


def is_past_due(today: date | Column) -> Column:
    """Check whether a loan is past due. This includes the due date itself, although no fine accrues on that day."""
    return F.col("due_date") <= F.lit(today)


def needs_sweep(today: date | Column) -> Column:
    """Check whether a loan is past due but not yet marked Overdue."""
    return has_status(BORROWED) & is_past_due(today)


def days_overdue(today: date | Column) -> Column:
    """Return the number of calendar days since the due date, negative if it is in the future."""
    return F.datediff(F.lit(today), "due_date")


def was_checked_out() -> Column:
    """Check whether the loan's dates show that the book was checked out for at least one day."""
    return F.coalesce(
        F.col("return_date") > F.col("borrow_date"), ~has_status(RETURNED)
    )


def calculate_fine(late_days: Column, rate: Decimal = DAILY_FINE) -> Column:
    """Calculate the fine with no cap or grace period. Return 0.00 if `late_days` is null or not positive."""
    return (F.greatest(late_days, F.lit(0)) * F.lit(rate)).cast(TOTAL)


def try_cast_fine(amount: Column) -> Column:
    """Cast the amount to the decimal type of the fines table, returning null on overflow."""
    return amount.try_cast(AMOUNT)


def unpaid_amount() -> Column:
    return F.when(~F.col("paid_status"), F.col("fine_amount"))


def to_money(amount: Column | str) -> Column:
    """Cast the amount to an exact decimal total, replacing null (such as an empty sum) with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)
