"""Request handlers: parse raw requests, accept or reject them, assign ids to new rows and update the tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.changes import borrows, catalog, members, returns
from lendlake.changes.effects import apply_outcomes
from lendlake.changes.outcomes import (
    INSERT_TABLE_BY_KIND,
    select_malformed,
    to_outcomes,
)
from lendlake.operators.frames import union_all
from lendlake.schema import DATE
from lendlake.scratch import materialize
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
    is_kind,
    deduplicate_requests,
    parse,
)
from lendlake.tables import Change, Tables


def prepare_requests(
    raw: DataFrame, kinds: Collection[str], business_date: date | Column
) -> DataFrame:
    """Filter raw requests to `kinds`, deduplicate and parse them, and add their business date."""
    return prepare_all_requests(raw.filter(is_kind(*kinds)), kinds, business_date)


def prepare_all_requests(
    raw: DataFrame, kinds: Collection[str], business_date: date | Column
) -> DataFrame:
    """Like `prepare_requests`, but keep requests of other kinds and mark them as malformed."""
    parsed_df = parse(deduplicate_requests(raw), kinds)
    return materialize(
        parsed_df.withColumn("business_date", F.lit(business_date).cast(DATE))
    )


def get_business_date_starts(
    raw: DataFrame, not_before: date = date.min
) -> list[tuple[int, date]]:
    """Return sorted (first seq, business date) pairs, at most one per date.

    The business date is the running maximum of the request dates. It never decreases, so a
    late-arriving request is applied on the business date of its arrival.
    """
    request_date = F.greatest(
        F.col("requested_at").cast(DATE), F.lit(not_before.isoformat()).cast(DATE)
    )
    first_seq_df = (
        raw.groupBy(request_date.alias("day"))
        .agg(F.min("seq").alias("seq"))
        .select("seq", "day")
    )
    starts = []
    for seq, day in sorted(first_seq_df.collect()):
        if not starts or day > starts[-1][1]:
            starts.append((seq, day))
    return starts


@dataclass(frozen=True)
class Handler:
    """The request kinds that a job handles, and the function that assigns each well-formed request a `reason`."""

    kinds: tuple[str, ...]
    decide: Callable[[Tables, DataFrame], DataFrame]

    def outcomes(self, tables: Tables, requests: DataFrame) -> DataFrame:
        """Return the outcome of each prepared request of this handler's kinds."""
        decisions_df = union_all(
            [
                self.decide(tables, requests),
                select_malformed(requests.filter(is_kind(*self.kinds))),
            ]
        )
        return to_outcomes(
            decisions_df,
            tables.last_ids(
                INSERT_TABLE_BY_KIND[kind].name
                for kind in self.kinds
                if kind in INSERT_TABLE_BY_KIND
            ),
        )

    def apply_prepared(self, tables: Tables, requests: DataFrame) -> Change:
        return apply_outcomes(tables, self.outcomes(tables, requests))

    def apply(self, tables: Tables, raw: DataFrame, today: date) -> Change:
        """Apply the raw requests of this handler's kinds as if processed one at a time in seq order."""
        return self.apply_prepared(tables, prepare_requests(raw, self.kinds, today))


BORROW_BOOKS = Handler((BORROW,), borrows.decide_borrows)
RETURN_BOOKS = Handler((RETURN,), returns.decide_returns)
RETURN_BOOKS_ALLOW_OVERDUE = Handler(
    (RETURN,), partial(returns.decide_returns, allow_overdue=True)
)
PAY_FINES = Handler((PAY,), returns.decide_payments)

ADD_BOOKS = Handler((ADD_BOOK,), catalog.decide_additions)
UPDATE_BOOKS = Handler((EDIT_BOOK,), catalog.decide_edits)
DELETE_BOOKS = Handler((DELETE_BOOK,), catalog.decide_deletions)
MERGE_CATALOG_CHANGES = Handler(
    (ADD_BOOK, EDIT_BOOK, DELETE_BOOK), catalog.decide_catalog_changes
)

REGISTER_MEMBERS = Handler((ADD_MEMBER,), members.decide_registrations)
UPDATE_MEMBERS = Handler((EDIT_MEMBER,), members.decide_edits)
DEACTIVATE_MEMBERS = Handler((DEACTIVATE_MEMBER,), members.decide_deactivations)
MERGE_MEMBER_CHANGES = Handler(
    (ADD_MEMBER, EDIT_MEMBER, DEACTIVATE_MEMBER), members.decide_member_changes
)

# Handlers keyed by batch job name. Each job runs for a single business date.
BATCH_JOBS = {
    "borrow_books": BORROW_BOOKS,
    "return_books": RETURN_BOOKS,
    "return_books_allow_overdue": RETURN_BOOKS_ALLOW_OVERDUE,
    "pay_fines": PAY_FINES,
    "add_books": ADD_BOOKS,
    "update_books": UPDATE_BOOKS,
    "delete_books": DELETE_BOOKS,
    "merge_catalog_changes": MERGE_CATALOG_CHANGES,
    "register_members": REGISTER_MEMBERS,
    "update_members": UPDATE_MEMBERS,
    "deactivate_members": DEACTIVATE_MEMBERS,
    "merge_member_changes": MERGE_MEMBER_CHANGES,
}
