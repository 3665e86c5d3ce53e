"""Build request outcomes and assign ids to the rows that requests insert."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendlake.functions.logic import any_of, first_matching_name
from lendlake.operators.ids import assign_sequential_ids
from lendlake.schema import (
    AMOUNT,
    BOOKS,
    BORROWINGS,
    DATE,
    FINES,
    BOOLEAN,
    ID,
    MEMBERS,
    TEXT,
)
from lendlake.scratch import materialize
from lendlake.snapshots import Write
from lendlake.sources.requests import (
    ADD_BOOK,
    ADD_MEMBER,
    BORROW,
    DEACTIVATE_MEMBER,
    DELETE_BOOK,
    EDIT_BOOK,
    EDIT_MEMBER,
    PAY,
    RETURN,
    VALUE_TYPES,
    columns_for_kind,
    is_kind,
)

OK = "OK"
NO_MATCH = "NO_MATCH"
BAD_REQUEST = "BAD_REQUEST"

# Client-facing messages, keyed by request kind for successes and by reason for errors.
SUCCESS_MESSAGES = {
    ADD_BOOK: "Book added successfully.",
    EDIT_BOOK: "Book updated.",
    DELETE_BOOK: "Book deleted.",
    ADD_MEMBER: "Member registered.",
    EDIT_MEMBER: "Member updated.",
    DEACTIVATE_MEMBER: "Member deactivated.",
    BORROW: "Book borrowed successfully.",
    RETURN: "Book returned. Fine: Rs.",
    PAY: "Fine marked as paid.",
}
ERROR_MESSAGES = {
    BAD_REQUEST: "Invalid data",
    "NO_COPIES": "No copies available.",
    "MEMBER_INACTIVE": "Member is not active.",
    "NOT_RETURNABLE": "Borrowing record not found or already returned.",
    "ON_LOAN": "Cannot delete a book that is currently borrowed.",
    "HAS_HISTORY": "Cannot delete a book that has been lent.",
    "BAD_DUE_DATE": "The due date is out of range.",
    "COPIES_CHECK": "Available copies must lie between 0 and the total.",
    "FINE_REFUSED": "The fine is too large, or the loan already has one.",
    "TOO_LONG": "A text is too long for its column.",
    "UNKNOWN_AUTHOR": "There is no such author.",
    "UNKNOWN_CATEGORY": "There is no such category.",
    "DUPLICATE_ISBN": "The ISBN is already in the catalogue.",
    "BAD_TYPE": "There is no such member type.",
    "DUPLICATE_EMAIL": "The email is already registered.",
}

# The table into which an accepted request of each kind can insert a row.
INSERT_TABLE_BY_KIND = {
    ADD_BOOK: BOOKS,
    ADD_MEMBER: MEMBERS,
    BORROW: BORROWINGS,
    RETURN: FINES,
}

# Store datasets: a log with one row per processed request, and the rejected requests with their raw body, if any.
OUTCOME_LOG = "outcomes"
REJECTED_REQUESTS = "refused_requests"

_OUTCOME_TYPES = {
    "seq": ID,
    "kind": TEXT,
    "business_date": DATE,
    "result": TEXT,
    "reason": TEXT,
    "message": TEXT,
    "error": TEXT,
    "body": TEXT,
    **VALUE_TYPES,
    "due_date": DATE,
    "fine_amount": AMOUNT,
    "was_paid": BOOLEAN,
    "was_active": BOOLEAN,
}
OUTCOMES = StructType(
    [StructField(name, data_type) for name, data_type in _OUTCOME_TYPES.items()]
)


def select_well_formed(requests: DataFrame, kind: str) -> DataFrame:
    """Return the well-formed requests of `kind`, with only the columns that kind uses."""
    valid_df = requests.filter(is_kind(kind) & F.col("error").isNull())
    return valid_df.select("seq", "kind", "business_date", *columns_for_kind(kind))


def select_malformed(requests: DataFrame) -> DataFrame:
    """Return the malformed requests, which are rejected as BAD_REQUEST without any table lookup."""
    return requests.filter(F.col("error").isNotNull()).withColumn(
        "reason", F.lit(BAD_REQUEST)
    )


def is_accepted(*kinds: str) -> Column:
    """Check whether a request is of one of `kinds` and has reason OK, meaning it is applied to the tables."""
    return is_kind(*kinds) & (F.col("reason") == OK)


def creates_row(*kinds: str) -> Column:
    """Check whether a request of one of `kinds` was accepted and inserts a row. A return does only if it is fined."""
    return any_of(
        (
            is_accepted(kind) & (F.col("fine_amount") > 0)
            if kind == RETURN
            else is_accepted(kind)
        )
        for kind in kinds
    )


def to_outcomes(decisions_df: DataFrame, last_ids: Mapping[str, int]) -> DataFrame:
    """Convert requests that have a `reason` into outcomes, materialized for reuse.

    Rows inserted into the tables in `last_ids` get sequential ids in seq order, reported in that
    table's id column. Rejected requests do not consume an id.
    """
    df = decisions_df.select(
        *[name for name in OUTCOMES.names if name in decisions_df.columns]
    )
    exprs = {
        field.name: (
            F.col(field.name)
            if field.name in df.columns
            else F.lit(None).cast(field.dataType)
        )
        for field in OUTCOMES
    }
    if insert_tables := {
        kind: table
        for kind, table in INSERT_TABLE_BY_KIND.items()
        if table.name in last_ids
    }:
        sequence_name = first_matching_name(
            {table.name: creates_row(kind) for kind, table in insert_tables.items()}
        )
        df, _ = assign_sequential_ids(df, sequence_name, ["seq"], last_ids)
    else:
        df = materialize(df)
    for kind, table in insert_tables.items():
        exprs[table.id] = F.when(is_kind(kind), F.col("new_id")).otherwise(
            exprs[table.id]
        )

    exprs["due_date"] = F.when(is_accepted(BORROW), exprs["due_date"])
    for detail_column in ("fine_amount", "was_paid", "was_active"):
        exprs[detail_column] = F.when(F.col("reason") == OK, exprs[detail_column])
    # A request that matches no existing row is a no-op, not an error.
    succeeded = F.col("reason").isin(OK, NO_MATCH)
    fine_text = F.when(is_kind(RETURN), exprs["fine_amount"].cast(TEXT))
    success_message = F.concat_ws("", _lookup(SUCCESS_MESSAGES, "kind"), fine_text)
    exprs["result"] = F.when(succeeded, "SUCCESS").otherwise("ERROR")
    exprs["message"] = F.when(succeeded, success_message).otherwise(
        _lookup(ERROR_MESSAGES, "reason")
    )
    return df.select(*[expr.alias(name) for name, expr in exprs.items()])


def build_outcome_writes(outcomes: DataFrame) -> dict[str, Write]:
    """Build the writes that log all outcomes and quarantine rejected requests with their reason."""
    return {
        OUTCOME_LOG: Write(outcomes.drop("error", "body")),
        REJECTED_REQUESTS: Write(outcomes.filter(F.col("result") == "ERROR")),
    }


def _lookup(messages: Mapping[str, str], key_column: str) -> Column:
    return F.map_from_arrays(F.lit(list(messages)), F.lit(list(messages.values())))[
        F.col(key_column)
    ]
