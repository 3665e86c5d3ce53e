"""Schemas for the six stored tables: columns, widths, defaults, and primary, unique and foreign keys.

Readers, loaders and audits all derive their rules from these declarations.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
AMOUNT = DecimalType(8, 2)
TOTAL = DecimalType(18, 2)

# Allowed values for member_type and status.
MEMBER_TYPES = ("Student", "Faculty", "Public")
BORROWED, RETURNED, OVERDUE = LOAN_STATES = ("Borrowed", "Returned", "Overdue")

# Default business date for named queries. No job reads the wall clock,
# so reruns are deterministic.
DEFAULT_BUSINESS_DATE = date(2024, 3, 15)

# Sentinel for a column that defaults to the business date of the run.
TODAY = object()


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum length in characters; `parent` is the referenced table."""

    name: str
    type: DataType
    width: int | None = None
    optional: bool = False
    default: object = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: a generated primary key, the fields supplied on insert, and at most one unique key."""

    name: str
    id: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    unique_name: str | None = None

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return (Field(self.id, ID), *self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.all_fields]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.all_fields]
        )

    def field(self, name: str) -> Field:
        return self.all_fields[self.columns.index(name)]


AUTHORS = Table(
    "authors",
    "author_id",
    (
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("country", TEXT, 50, optional=True),
    ),
    unique=("first_name", "last_name"),
    unique_name="author_name",
)

CATEGORIES = Table(
    "categories",
    "category_id",
    (
        Field("category_name", TEXT, 100),
        Field("description", TEXT, 255, optional=True),
    ),
    unique=("category_name",),
    unique_name="category_name",
)

BOOKS = Table(
    "books",
    "book_id",
    (
        Field("isbn", TEXT, 20),
        Field("title", TEXT, 200),
        Field("author_id", ID, parent="authors"),
        Field("category_id", ID, parent="categories"),
        Field("publish_year", INT, optional=True),
        Field("total_copies", INT, default=1),
        Field("available_copies", INT, default=1),
        Field("shelf_location", TEXT, 20, optional=True),
    ),
    unique=("isbn",),
    unique_name="isbn",
)

MEMBERS = Table(
    "members",
    "member_id",
    (
        Field("full_name", TEXT, 100),
        Field("email", TEXT, 100),
        Field("phone", TEXT, 20, optional=True),
        Field("address", TEXT, 255, optional=True),
        Field("member_type", TEXT, 20, default="Student"),
        Field("join_date", DATE, default=TODAY),
        Field("is_active", BOOLEAN, default=True),
    ),
    unique=("email",),
    unique_name="email",
)

BORROWINGS = Table(
    "borrowings",
    "borrow_id",
    (
        Field("book_id", ID, parent="books"),
        Field("member_id", ID, parent="members"),
        Field("borrow_date", DATE, default=TODAY),
        Field("due_date", DATE),
        Field("return_date", DATE, optional=True),
        Field("status", TEXT, 20, default=BORROWED),
    ),
)

FINES = Table(
    "fines",
    "fine_id",
    (
        Field("borrow_id", ID, parent="borrowings"),
        Field("fine_amount", AMOUNT, default=Decimal("0.00")),
        Field("paid_status", BOOLEAN, default=False),
        Field("paid_date", DATE, optional=True),
    ),
    unique=("borrow_id",),
    unique_name="fine_per_loan",
)

TABLES = {
    table.name: table
    for table in (AUTHORS, CATEGORIES, BOOKS, MEMBERS, BORROWINGS, FINES)
}


def get_table(name: str) -> Table:
    """Look up a table by its exact name."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return TABLES[name]
