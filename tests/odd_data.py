"""A small library dataset that exercises every rule often. All names, contacts and malformed texts are synthetic.

Ids exceed 32 bits, a third of all foreign keys point to a single row, stored rows violate their constraints,
and requests contend for the same few books, loans, ISBNs and emails.
"""

import json
import random
from datetime import date, timedelta

from tests.one_at_a_time import Library
from tests.support import Dataset, request

FIRST_ID = 2**33
UNKNOWN_KIND = "renew"
SIZES = {
    "authors": 6,
    "categories": 4,
    "books": 40,
    "members": 25,
    "borrowings": 400,
    "fines": 300,
}

TITLES = ["River Stone", "river stone  ", " River Stone", "100% Études"]
TITLES += ["The\nEnd of a_b", 'C:\\ "[x]"\t', "", "📘" * 200]
NAMES = ["Sam Reed", "SAM REED ", "Zoë Vale", "zoë vale", "", "Lee Park"]
PHONES = [None, "", "n/a", "555-010", "555-0100", "(555) 01 00", "555-0101", "5550102"]
ADDRESSES = [
    None,
    "",
    "  ",
    "1 Elm St",
    "1 ELM ST ",
    " 1 Elm St",
    "2 Oak Rd",
    "5550102",
]
ADDRESSES += [f"{number} Ash" for number in range(20)]
STATES = ["Borrowed"] * 5 + [
    "BORROWED ",
    "Overdue",
    "overdue",
    "Returned",
    "Returned",
    "RETURNED ",
]
TERMS = [
    *[
        None,
        "",
        "  ",
        "stone",
        " STONE ",
        "river sto",
        "river stone",
        "r",
        "ét",
        "nowhere",
    ],
    *["📘" * 250, "\\", "]", "a-1"],
    *[
        "%",
        "_",
        "_" * 14,
        "%_%_",
        "the%of",
        "r_ver",
        "e_e",
        "100[%]",
        "[[]x]",
        "[x",
        "[]",
        "[^]",
        "[a-c]",
        "[^a-z]",
    ],
    *[
        "[z-a]",
        "[^z-a]",
        "[-1]",
        "[a-]1",
        "[r-s][t-u]",
        "[^ ]%[0-9]",
        "a[_]b",
        "stone%river",
        "%a%e%i%o%u%",
    ],
]
MALFORMED_BODIES = [None, "", "null", "[]", "{}"]
MALFORMED_BODIES += [
    '{"bookId": 1}',
    '{"bookId": "1"',
    "{'title': 'x'}",
    '{"a": null}',
    "{} x",
]
MALFORMED_NUMBERS = ["", "1.5", "1e3", "٣", "7\n", "9" * 20]

# A loan can be past due but not yet marked overdue only after a day with no returns.
OPEN_DAYS = [10, 11, 15, 19, 23]


def _generate_follow_up_requests(
    generator: "_Maker", dataset: Dataset, count: int = 400
) -> list[dict]:
    """Generate a request log in which half of the references target a recently created row or the next id."""
    library = Library(dataset).run(dataset["requests"])
    default_ref = generator.ref
    request_log = []

    def pick_recent_ref(table: str, fraction: float = 1.0) -> int:
        is_recent = (
            table not in ("authors", "categories") and generator.rng.random() < 0.5
        )
        return (
            library.last_ids[table] + generator.rng.randint(-3, 1)
            if is_recent
            else default_ref(table, fraction)
        )

    generator.ref = pick_recent_ref
    for index in range(count):
        row = generator.request(index, count, isbns=range(100, 108))
        request_log.append(
            row
            | {
                "seq": row["seq"] + FIRST_ID,
                "requested_at": row["requested_at"] + timedelta(14),
            }
        )
        library.run(request_log[-1:])
    return request_log
