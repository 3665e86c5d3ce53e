"""Consistency checks, within loans and across tables, that the declared constraints do not cover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.changes.outcomes import OK
from lendlake.changes.returns import return_reason, returns_in_context
from lendlake.functions.loans import (
    days_overdue,
    has_status,
    is_open,
    is_past_due,
    needs_sweep,
    calculate_fine,
)
from lendlake.functions.logic import all_matching_names, any_of, first_matching_name
from lendlake.functions.text import parse_string_object, parse_value
from lendlake.operators.lookups import join_summary
from lendlake.reports.popularity import loans_per_book
from lendlake.schema import INT, OVERDUE, RETURNED
from lendlake.sources.requests import ADD_BOOK, ADD_MEMBER, BORROW, is_kind
from lendlake.tables import Tables

# Fields required by the entry forms: rule name -> (request kind, required key).
REQUIRED_FIELDS = {
    "isbn_required": (ADD_BOOK, "isbn"),
    "title_required": (ADD_BOOK, "title"),
    "name_required": (ADD_MEMBER, "fullName"),
    "email_required": (ADD_MEMBER, "email"),
    "book_required": (BORROW, "bookId"),
    "member_required": (BORROW, "memberId"),
}
FORM_DUE_DAYS = (1, 60)


def check_request_fields(raw_requests: DataFrame) -> DataFrame:
    """Return one row per raw request and violated form validation rule. Unparseable bodies are skipped."""
    payload = F.col("sent")
    rules = {
        rule: is_kind(kind) & (F.coalesce(payload[key], F.lit("")) == "")
        for rule, (kind, key) in REQUIRED_FIELDS.items()
    }
    in_range = parse_value(payload["dueDays"], INT).between(*FORM_DUE_DAYS)
    rules["due_days_range"] = (
        is_kind(BORROW) & payload["dueDays"].isNotNull() & ~in_range.eqNullSafe(True)
    )
    # Deduplicate redelivered requests last, so only the violations are shuffled.
    return (
        raw_requests.filter(is_kind(ADD_BOOK, ADD_MEMBER, BORROW))
        .withColumn("sent", parse_string_object(F.col("body")))
        .select(
            "seq",
            "kind",
            F.explode(F.when(payload.isNotNull(), all_matching_names(rules))).alias(
                "rule"
            ),
        )
        .distinct()
    )


def check_loan_states(tables: Tables, today: date) -> DataFrame:
    """Return one row per loan and violated status or date consistency rule."""
    return_date = F.col("return_date")
    rules = {
        "stale_status": needs_sweep(today),
        "overdue_too_early": ~is_past_due(today) & has_status(OVERDUE),
        "returned_without_date": return_date.isNull() & has_status(RETURNED),
        "open_with_return_date": return_date.isNotNull() & is_open(),
        "returned_before_borrowed": return_date < F.col("borrow_date"),
        "due_before_borrowed": F.col("due_date") < F.col("borrow_date"),
    }
    invalid_loans = tables.borrowings.filter(any_of(rules.values()))
    return invalid_loans.select(
        "borrow_id", F.explode(all_matching_names(rules)).alias("rule")
    )


def reconcile_stock(tables: Tables) -> DataFrame:
    """Find books whose available copies plus open loans differ from their total, and count the blocked returns."""
    open_loan_counts = tables.open_loans.groupBy("book_id").count()
    open_loans = F.zeroifnull("count")
    drift = open_loans + F.col("available_copies") - F.col("total_copies")
    return (
        tables.books.join(open_loan_counts, "book_id", "left")
        .filter(drift != 0)
        .select(
            "book_id",
            "total_copies",
            "available_copies",
            open_loans.alias("open_loans"),
            drift.alias("drift"),
            F.least(F.greatest(drift, F.lit(0)), open_loans).alias("blocked_returns"),
        )
    )


def unreturnable_loans(tables: Tables, today: date) -> DataFrame:
    """Find open loans whose return would be rejected today even with Overdue loans allowed, with the reason.

    Each loan is validated as if it were the day's first return, so these need manual correction.
    """
    returns = tables.open_loans.select(
        "borrow_id", "member_id", F.lit(today).alias("business_date")
    )
    validated = returns_in_context(tables, returns, allow_overdue=True).withColumn(
        "reason", return_reason(F.lit(True))
    )
    return validated.filter(F.col("reason") != OK).select(
        "borrow_id", "book_id", "member_id", "due_date", "reason"
    )


def reconcile_fines(tables: Tables) -> DataFrame:
    """Find missing, incorrect, unwarranted or orphaned fines by comparing stored and expected amounts."""
    expected = F.col("expected_amount")
    charged = F.col("fine_amount")
    late_days = F.when(has_status(RETURNED), days_overdue(F.col("return_date")))
    issue = first_matching_name(
        {
            "NO_LOAN": expected.isNull(),
            "MISSING_FINE": (expected > 0) & charged.isNull(),
            "UNFOUNDED_FINE": (expected == 0) & charged.isNotNull(),
            "WRONG_AMOUNT": expected != charged,
        }
    )
    return (
        tables.borrowings.select(
            "borrow_id", calculate_fine(late_days).alias("expected_amount")
        )
        .join(tables.fines, "borrow_id", "full")
        .filter(issue.isNotNull())
        .select("borrow_id", "fine_id", issue.alias("issue"), expected, charged)
    )


def duplicate_books(tables: Tables) -> DataFrame:
    """Find books whose ISBNs differ only in hyphens, spaces or case, with copy and loan totals per group."""
    books = tables.books.withColumn(
        "isbn_key", F.translate(F.upper("isbn"), "- ", "")
    ).filter(F.col("isbn_key") != "")
    duplicate_groups = (
        books.join(loans_per_book(tables), "book_id", "left")
        .groupBy("isbn_key")
        .agg(
            F.min("book_id").alias("keep_book_id"),
            F.count("*").alias("group_size"),
            F.sum("total_copies").alias("group_copies"),
            F.zeroifnull(F.sum("times_borrowed")).alias("group_loans"),
        )
        .filter(F.col("group_size") > 1)
    )
    return join_summary(books, duplicate_groups, ["isbn_key"], "inner").select(
        "book_id", *duplicate_groups.columns
    )
