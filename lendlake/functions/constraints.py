"""Row-level integrity constraints, shared by audits, loaders and edits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.loans import MAX_FINE
from lendlake.functions.logic import any_of
from lendlake.functions.text import normalize_text, is_one_of, trimmed_length
from lendlake.schema import (
    AMOUNT,
    BOOKS,
    BORROWINGS,
    LOAN_STATES,
    MEMBER_TYPES,
    MEMBERS,
    TEXT,
    Field,
    Table,
)


def _exceeds_limit(field: Field) -> Column:
    return (
        trimmed_length(field.name) > field.width
        if field.width
        else F.abs(field.name) > MAX_FINE
    )


def width_faults(table: Table) -> dict[str, Column]:
    """Map each text or amount column to a condition that is true if its value exceeds the column limit."""
    return {
        field.name: _exceeds_limit(field)
        for field in table.fields
        if field.width or field.type == AMOUNT
    }


def exceeds_column_limits(table: Table, *names: str) -> Column:
    """Check whether any of the named columns exceeds its length or amount limit."""
    return any_of(_exceeds_limit(table.field(name)) for name in names)


def null_faults(table: Table) -> dict[str, Column]:
    """Map each required column, excluding the primary key, to a condition that is true if it is null."""
    return {
        field.name: F.col(field.name).isNull()
        for field in table.fields
        if not field.optional
    }


def domain_faults(table: Table) -> dict[str, Column]:
    """Map each domain constraint to its violation condition. A comparison with null is not a violation."""
    if table is BOOKS:
        available = F.col("available_copies")
        return {"copies": (available < 0) | (available > F.col("total_copies"))}
    if table is MEMBERS:
        return {"member_type": ~is_one_of("member_type", MEMBER_TYPES)}
    if table is BORROWINGS:
        return {"status": ~is_one_of("status", LOAN_STATES)}
    return {}


def unique_key(table: Table) -> Column:
    """Return the row's unique key as a normalized string, or null if the table has none or a key column is null."""
    if not table.unique:
        return F.lit(None).cast(TEXT)
    *leading, last = [normalize_text(F.col(name).cast(TEXT)) for name in table.unique]
    # Length prefixes prevent collisions between composite keys such as ("a b", "c") and ("a", "b c").
    return F.concat(
        *[F.concat(F.length(part).cast(TEXT), F.lit(":"), part) for part in leading],
        last
    )
