"""Sequential pure-Python reference implementation of the lending rules. Batch jobs must match its results."""

import json
import re
from collections.abc import Collection, Iterable
from copy import deepcopy
from datetime import date, timedelta
from decimal import Decimal

from lendlake.schema import TABLES
from lendlake.tables import Tables
from tests.support import Dataset, index_by_key

DETAILS = {
    "borrow": ("borrow_id", "due_date"),
    "return": ("fine_id", "fine_amount"),
    "add_book": ("book_id",),
    "add_member": ("member_id",),
}


class BadRequest(Exception):
    pass


def normalize_text(text: str) -> str:
    return text.rstrip(" ").lower()


def _too_long(*texts_and_widths: tuple[str, int]) -> bool:
    return any(len(text.rstrip(" ")) > width for text, width in texts_and_widths)


class RequestParser:
    """Parse and validate the fields of a raw request on access."""

    def __init__(self, row: dict):
        self.row = row

    def path(self, name: str) -> int:
        if self.row.get(name) is None:
            raise BadRequest
        return self.row[name]

    def text(self, key: str, default: str | None = None) -> str:
        try:
            body = json.loads(self.row["body"] or "")
        except ValueError:
            raise BadRequest from None
        if not isinstance(body, dict) or not all(
            isinstance(value, str) for value in {key: default, **body}.values()
        ):
            raise BadRequest
        return body.get(key, default)

    def integer(self, key: str, bits: int, default: str | None = None) -> int:
        text = self.text(key, default)
        if not re.fullmatch(" *[+-]?[0-9]+ *", text) or not -(2 ** (bits - 1)) <= int(
            text
        ) < 2 ** (bits - 1):
            raise BadRequest
        return int(text)


class Library:
    """In-memory model of the six tables, keyed by ID. Each request handler returns a reason code and any details."""

    def __init__(self, dataset: Dataset, allow_overdue: bool = False):
        self.rows = {
            name: {row[table.id]: deepcopy(row) for row in dataset[name]}
            for name, table in TABLES.items()
        }
        self.last_ids = {name: max(rows, default=0) for name, rows in self.rows.items()}
        self.books, self.members = self.rows["books"], self.rows["members"]
        self.loans, self.fines = self.rows["borrowings"], self.rows["fines"]
        self.returnable = ("borrowed", "overdue") if allow_overdue else ("borrowed",)
        self.today = date.min
        self.outcomes = {}

    def run(
        self,
        requests: Iterable[dict],
        kinds: Collection[str] = (),
        today: date | None = None,
    ) -> "Library":
        """Process requests of the given kinds in sequence order, or all requests if `kinds` is empty."""
        for row in sorted(requests, key=lambda row: row["seq"]):
            if (row["kind"] in kinds or not kinds) and row["seq"] not in self.outcomes:
                self.today = today or max(self.today, row["requested_at"].date())
                try:
                    outcome = getattr(self, f"on_{row['kind']}", self.refuse)(
                        RequestParser(row)
                    )
                except BadRequest:
                    outcome = "BAD_REQUEST"
                if isinstance(outcome, str):
                    outcome = (outcome, *[None for _ in DETAILS.get(row["kind"], ())])
                self.outcomes[row["seq"]] = (self.today, *outcome)
        return self

    def assert_same_outcomes(self, outcomes_df) -> None:
        actual = {
            seq: (
                row["business_date"],
                row["reason"],
                *[row[name] for name in DETAILS.get(row["kind"], ())],
            )
            for seq, row in index_by_key(outcomes_df, "seq").items()
        }
        assert actual == self.outcomes

    def assert_same_tables(self, tables: Tables) -> None:
        for name, table in TABLES.items():
            assert index_by_key(tables[name], table.id) == self.rows[name], name
        assert tables.last_ids() == self.last_ids

    def insert(self, name: str, *values: object) -> int:
        self.last_ids[name] += 1
        new_id = self.last_ids[name]
        self.rows[name][new_id] = dict(
            zip(TABLES[name].columns, (new_id, *values), strict=True)
        )
        return new_id

    def sweep(self) -> None:
        for loan in self.loans.values():
            if (
                loan["due_date"] <= self.today
                and normalize_text(loan["status"]) == "borrowed"
            ):
                loan["status"] = "Overdue"

    def refuse(self, request: RequestParser):
        raise BadRequest

    def on_borrow(self, request: RequestParser):
        book_id = request.integer("bookId", 64)
        member_id = request.integer("memberId", 64)
        due_days = request.integer("dueDays", 32, "14")
        if book_id not in self.books or self.books[book_id]["available_copies"] <= 0:
            return "NO_COPIES"
        if member_id not in self.members or not self.members[member_id]["is_active"]:
            return "MEMBER_INACTIVE"
        if (
            not date(1753, 1, 1).toordinal()
            <= self.today.toordinal() + due_days
            <= date.max.toordinal()
        ):
            return "BAD_DUE_DATE"
        self.books[book_id]["available_copies"] -= 1
        due_date = self.today + timedelta(due_days)
        return (
            "OK",
            self.insert(
                "borrowings", book_id, member_id, self.today, due_date, None, "Borrowed"
            ),
            due_date,
        )

    def on_return(self, request: RequestParser):
        loan = self.loans.get(request.path("borrow_id"))
        if not loan or normalize_text(loan["status"]) not in self.returnable:
            return "NOT_RETURNABLE"
        book = self.books.get(loan["book_id"])
        if book and book["available_copies"] >= book["total_copies"]:
            return "COPIES_CHECK"
        fine = Decimal("10.00") * max((self.today - loan["due_date"]).days, 0)
        if fine >= 1_000_000 or (
            fine
            and any(
                row["borrow_id"] == loan["borrow_id"] for row in self.fines.values()
            )
        ):
            return "FINE_REFUSED"
        loan.update(status="Returned", return_date=self.today)
        if book:
            book["available_copies"] += 1
        self.sweep()
        return (
            "OK",
            (
                self.insert("fines", loan["borrow_id"], fine, False, None)
                if fine
                else None
            ),
            fine,
        )

    def on_pay(self, request: RequestParser):
        fine = self.fines.get(request.path("fine_id"))
        if not fine:
            return "NO_MATCH"
        fine.update(paid_status=True, paid_date=self.today)
        return "OK"

    def on_add_book(self, request: RequestParser):
        isbn = request.text("isbn")
        title = request.text("title")
        shelf = request.text("shelfLocation")
        author_id = request.integer("authorId", 64)
        category_id = request.integer("categoryId", 64)
        year = request.integer("publishYear", 32)
        copies = request.integer("totalCopies", 32)
        if _too_long((isbn, 20), (title, 200), (shelf, 20)):
            return "TOO_LONG"
        if copies < 0:
            return "COPIES_CHECK"
        if author_id not in self.rows["authors"]:
            return "UNKNOWN_AUTHOR"
        if category_id not in self.rows["categories"]:
            return "UNKNOWN_CATEGORY"
        if any(
            normalize_text(book["isbn"]) == normalize_text(isbn)
            for book in self.books.values()
        ):
            return "DUPLICATE_ISBN"
        return "OK", self.insert(
            "books", isbn, title, author_id, category_id, year, copies, copies, shelf
        )

    def on_edit_book(self, request: RequestParser):
        book = self.books.get(request.path("book_id"))
        title = request.text("title")
        shelf = request.text("shelfLocation")
        copies = request.integer("totalCopies", 32)
        if not book:
            return "NO_MATCH"
        if _too_long((title, 200), (shelf, 20)):
            return "TOO_LONG"
        if copies < book["available_copies"]:
            return "COPIES_CHECK"
        book.update(title=title, shelf_location=shelf, total_copies=copies)
        return "OK"

    def on_delete_book(self, request: RequestParser):
        book_id = request.path("book_id")
        if book_id not in self.books:
            return "NO_MATCH"
        if statuses := {
            normalize_text(loan["status"])
            for loan in self.loans.values()
            if loan["book_id"] == book_id
        }:
            return "ON_LOAN" if "borrowed" in statuses else "HAS_HISTORY"
        del self.books[book_id]
        return "OK"

    def on_add_member(self, request: RequestParser):
        texts = [
            request.text("fullName"),
            request.text("email"),
            request.text("phone", ""),
            request.text("address", ""),
        ]
        member_type = request.text("memberType", "Student")
        if _too_long(*zip([*texts, member_type], [100, 100, 20, 255, 20])):
            return "TOO_LONG"
        if normalize_text(member_type) not in ("student", "faculty", "public"):
            return "BAD_TYPE"
        if any(
            normalize_text(member["email"]) == normalize_text(texts[1])
            for member in self.members.values()
        ):
            return "DUPLICATE_EMAIL"
        return "OK", self.insert("members", *texts, member_type, self.today, True)

    def on_edit_member(self, request: RequestParser):
        member = self.members.get(request.path("member_id"))
        name = request.text("fullName")
        active_flag = request.text("isActive")
        phone = request.text("phone", "")
        address = request.text("address", "")
        if not member:
            return "NO_MATCH"
        if _too_long((name, 100), (phone, 20), (address, 255)):
            return "TOO_LONG"
        member.update(
            full_name=name, phone=phone, address=address, is_active=active_flag == "1"
        )
        return "OK"

    def on_deactivate_member(self, request: RequestParser):
        member = self.members.get(request.path("member_id"))
        if not member:
            return "NO_MATCH"
        member["is_active"] = False
        return "OK"
