"""Apply accepted requests to the tables.

All updates derive from a single materialized outcomes DataFrame, so each request is atomic across
the tables it affects. Requests are aggregated by key before being joined to a table, and only the
affected rows are written. Inserts run first so that later requests can update the new rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendlake.changes.outcomes import INSERT_TABLE_BY_KIND, is_accepted, creates_row
from lendlake.functions.loans import needs_sweep
from lendlake.operators.frames import union_all
from lendlake.schema import BORROWED, BORROWINGS, DATE, INT, OVERDUE, RETURNED
from lendlake.sources.requests import (
    ADD_BOOK,
    ADD_MEMBER,
    BORROW,
    DEACTIVATE_MEMBER,
    DELETE_BOOK,
    EDIT_BOOK,
    EDIT_MEMBER,
    KINDS,
    PAY,
    RETURN,
    is_kind,
)
from lendlake.tables import CLOSED_LOANS, OPEN_LOANS, Change, Tables

EDITED_BOOK_COLUMNS = ("title", "shelf_location", "total_copies")
EDITED_MEMBER_COLUMNS = ("full_name", "phone", "address")


def apply_outcomes(tables: Tables, outcomes: DataFrame) -> Change:
    """Apply the accepted requests in `outcomes`."""
    tally = outcomes.agg(
        *[F.count_if(is_accepted(kind)).alias(kind) for kind in KINDS],
        *[
            F.max(F.when(creates_row(kind), F.col(table.id))).alias(table.id)
            for kind, table in INSERT_TABLE_BY_KIND.items()
        ],
        F.max(F.when(is_accepted(RETURN), F.col("seq"))).alias("last_return"),
        F.max(F.when(is_accepted(RETURN), F.col("business_date"))).alias(
            "last_return_date"
        ),
    ).first()
    if tally[DELETE_BOOK]:
        tables = tables.recording(tables.last_ids(["books"]))
    tables = tables.recording(
        {
            table.name: tally[table.id]
            for table in INSERT_TABLE_BY_KIND.values()
            if tally[table.id] is not None
        }
    )
    for apply_changes in (
        _apply_book_changes,
        _apply_member_changes,
        _apply_loan_changes,
        _apply_fine_changes,
    ):
        tables = apply_changes(tables, outcomes, tally)
    return Change(tables, outcomes)


def mark_overdue(tables: Tables, today: date) -> Change:
    """Mark every past-due Borrowed loan as Overdue. The outcomes are the ids of the updated loans."""
    overdue_df = tables.open_loans.filter(needs_sweep(today)).withColumn(
        "status", F.lit(OVERDUE)
    )
    return Change(
        tables.changing(OPEN_LOANS, overdue_df), overdue_df.select("borrow_id")
    )


def get_insert_rows(outcomes: DataFrame, kind: str) -> DataFrame:
    """Return the outcomes of `kind` that insert a row, with all columns of the new row initialized."""
    today = F.col("business_date")
    null_date = F.lit(None).cast(DATE)
    initial_values = {
        ADD_BOOK: {"available_copies": F.col("total_copies")},
        ADD_MEMBER: {"join_date": today, "is_active": F.lit(True)},
        BORROW: {
            "borrow_date": today,
            "return_date": null_date,
            "status": F.lit(BORROWED),
        },
        RETURN: {"paid_status": F.lit(False), "paid_date": null_date},
    }
    return outcomes.filter(creates_row(kind)).withColumns(initial_values[kind])


def _latest_value(value: Column, *kinds: str) -> Column:
    return F.max_by(value, F.when(is_kind(*kinds), F.col("seq")))


def _edited_columns(names: tuple[str, ...]) -> dict[str, Column]:
    return {name: F.coalesce(F.col("edit")[name], F.col(name)) for name in names}


def _apply_book_changes(tables: Tables, outcomes: DataFrame, tally: Row) -> Tables:
    if tally[ADD_BOOK]:
        tables = tables.appending("books", get_insert_rows(outcomes, ADD_BOOK))
    kinds = (BORROW, RETURN, EDIT_BOOK, DELETE_BOOK)
    if not any(tally[kind] for kind in kinds):
        return tables
    book_changes_df = (
        outcomes.filter(is_accepted(*kinds))
        .groupBy("book_id")
        .agg(
            (F.count_if(is_kind(RETURN)) - F.count_if(is_kind(BORROW))).alias(
                "restocked"
            ),
            _latest_value(F.struct(*EDITED_BOOK_COLUMNS), EDIT_BOOK).alias("edit"),
            F.bool_or(is_kind(DELETE_BOOK)).alias("deleted"),
        )
    )
    updates = {
        "available_copies": (F.col("available_copies") + F.col("restocked")).cast(INT)
    }
    if tally[EDIT_BOOK]:
        updates |= _edited_columns(EDITED_BOOK_COLUMNS)
    return tables.changing(
        "books",
        tables.books.join(book_changes_df, "book_id").withColumns(updates),
        F.col("deleted"),
    )


def _apply_member_changes(tables: Tables, outcomes: DataFrame, tally: Row) -> Tables:
    if tally[ADD_MEMBER]:
        tables = tables.appending("members", get_insert_rows(outcomes, ADD_MEMBER))
    kinds = (EDIT_MEMBER, DEACTIVATE_MEMBER)
    if not any(tally[kind] for kind in kinds):
        return tables
    member_changes_df = (
        outcomes.filter(is_accepted(*kinds))
        .groupBy("member_id")
        .agg(
            _latest_value(F.struct(*EDITED_MEMBER_COLUMNS), EDIT_MEMBER).alias("edit"),
            _latest_value(is_kind(EDIT_MEMBER) & F.col("is_active"), *kinds).alias(
                "left_active"
            ),
        )
    )
    updates = {
        **_edited_columns(EDITED_MEMBER_COLUMNS),
        "is_active": F.col("left_active"),
    }
    return tables.changing(
        "members",
        tables.members.join(member_changes_df, "member_id").withColumns(updates),
    )


def _apply_loan_changes(tables: Tables, outcomes: DataFrame, tally: Row) -> Tables:
    new_loans_df = get_insert_rows(outcomes, BORROW).select(*BORROWINGS.columns, "seq")
    if not tally[RETURN]:
        return tables.appending(OPEN_LOANS, new_loans_df) if tally[BORROW] else tables

    returns_df = outcomes.filter(is_accepted(RETURN)).select(
        "borrow_id", "business_date"
    )
    loans_df = (
        union_all([tables.open_loans, new_loans_df])
        if tally[BORROW]
        else tables.open_loans.withColumn("seq", F.lit(None))
    )
    closed_df = loans_df.join(returns_df, "borrow_id").withColumns(
        {"return_date": F.col("business_date"), "status": F.lit(RETURNED)}
    )
    # Each return triggers an overdue sweep of the loans created before it, so the last sweep covers all earlier ones.
    is_new = F.col("seq").isNotNull()
    becomes_overdue = needs_sweep(tally["last_return_date"]) & (
        ~is_new | (F.col("seq") < tally["last_return"])
    )
    open_df = loans_df.filter(is_new | becomes_overdue).join(
        returns_df, "borrow_id", "left_anti"
    )
    changes_df = union_all(
        [
            closed_df,
            open_df.withColumn(
                "status", F.when(becomes_overdue, OVERDUE).otherwise(BORROWED)
            ),
        ]
    )
    return tables.appending(CLOSED_LOANS, closed_df).changing(
        OPEN_LOANS, changes_df, F.col("status") == RETURNED
    )


def _apply_fine_changes(tables: Tables, outcomes: DataFrame, tally: Row) -> Tables:
    if tally["fine_id"] is not None:
        tables = tables.appending("fines", get_insert_rows(outcomes, RETURN))
    if not tally[PAY]:
        return tables
    payments_df = (
        outcomes.filter(is_accepted(PAY))
        .groupBy("fine_id")
        .agg(F.max("business_date").alias("paid_date"))
    )
    paid_df = (
        tables.fines.drop("paid_date")
        .join(payments_df, "fine_id")
        .withColumn("paid_status", F.lit(True))
    )
    return tables.changing("fines", paid_df)
