"""Read the feed of write requests and parse their JSON bodies into typed columns."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from lendlake.functions.logic import any_of, first_matching_name
from lendlake.functions.text import parse_string_object, parse_value
from lendlake.schema import BOOLEAN, ID, INT, MEMBERS, TEXT
from lendlake.scratch import materialize
from lendlake.snapshots import Snapshot, Write
from lendlake.sources.parquet import read_validated_parquet

ADD_BOOK = "add_book"
EDIT_BOOK = "edit_book"
DELETE_BOOK = "delete_book"
ADD_MEMBER = "add_member"
EDIT_MEMBER = "edit_member"
DEACTIVATE_MEMBER = "deactivate_member"
BORROW = "borrow"
RETURN = "return"
PAY = "pay"

CIRCULATION_KINDS = (BORROW, RETURN, PAY)

# Landing datasets for parsed requests.
TYPED_REQUESTS = "typed_requests"
QUARANTINED_REQUESTS = "quarantined_requests"

PATH_IDS = ("book_id", "member_id", "borrow_id", "fine_id")

REQUESTS_SCHEMA = StructType(
    [
        StructField("seq", ID),
        StructField("requested_at", TimestampNTZType()),
        StructField("kind", TEXT),
        *[StructField(name, ID) for name in PATH_IDS],
        StructField("body", TEXT),
    ]
)


class BodyKey(NamedTuple):
    """The target column for a request body key. A key without a `default` is required."""

    column: str
    type: DataType = TEXT
    default: str | None = None


class RequestKind(NamedTuple):
    path_id: str | None = None
    keys: tuple[str, ...] = ()


# Body keys sent by clients, with default string values for the optional ones.
BODY_KEYS = {
    "bookId": BodyKey("book_id", ID),
    "memberId": BodyKey("member_id", ID),
    "dueDays": BodyKey("due_days", INT, default="14"),
    "isbn": BodyKey("isbn"),
    "title": BodyKey("title"),
    "authorId": BodyKey("author_id", ID),
    "categoryId": BodyKey("category_id", ID),
    "publishYear": BodyKey("publish_year", INT),
    "totalCopies": BodyKey("total_copies", INT),
    "shelfLocation": BodyKey("shelf_location"),
    "fullName": BodyKey("full_name"),
    "email": BodyKey("email"),
    "phone": BodyKey("phone", default=""),
    "address": BodyKey("address", default=""),
    "memberType": BodyKey("member_type", default=MEMBERS.field("member_type").default),
    "isActive": BodyKey("is_active", BOOLEAN),
}

KINDS = {
    ADD_BOOK: RequestKind(
        keys=(
            "isbn",
            "title",
            "authorId",
            "categoryId",
            "publishYear",
            "totalCopies",
            "shelfLocation",
        )
    ),
    EDIT_BOOK: RequestKind("book_id", ("title", "shelfLocation", "totalCopies")),
    DELETE_BOOK: RequestKind("book_id"),
    ADD_MEMBER: RequestKind(
        keys=("fullName", "email", "phone", "address", "memberType")
    ),
    EDIT_MEMBER: RequestKind("member_id", ("fullName", "phone", "address", "isActive")),
    DEACTIVATE_MEMBER: RequestKind("member_id"),
    BORROW: RequestKind(keys=("bookId", "memberId", "dueDays")),
    RETURN: RequestKind("borrow_id"),
    PAY: RequestKind("fine_id"),
}

# The typed columns of a parsed request.
VALUE_TYPES = {
    **dict.fromkeys(PATH_IDS, ID),
    **{key.column: key.type for key in BODY_KEYS.values()},
}


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_parquet(spark, path, REQUESTS_SCHEMA)


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def is_unknown_kind() -> Column:
    """Return a predicate matching request kinds that no job handles."""
    return ~is_kind(*KINDS)


def columns_for_kind(kind: str) -> list[str]:
    """Return the typed columns populated by requests of the given kind."""
    path_id, keys = KINDS[kind]
    return ([path_id] if path_id else []) + [BODY_KEYS[key].column for key in keys]


def deduplicate_requests(raw_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries by `seq`. A resubmitted request has a new `seq` and is kept."""
    return raw_df.dropDuplicates(["seq"])


def parse(raw_df: DataFrame, kinds: Collection[str] = tuple(KINDS)) -> DataFrame:
    """Parse raw requests into typed columns, flagging each malformed row with a code in `error`.

    The result has the columns used by `kinds`, null where they do not apply to a request's kind. Of its inputs,
    a malformed request keeps only its path ID and raw `body`. Any kind not in `kinds` is treated as unknown.
    """
    keys = {
        name: key for name, key in BODY_KEYS.items() if _kinds_using_key(name, kinds)
    }
    kinds_by_path_id = {
        name: [kind for kind in kinds if KINDS[kind].path_id == name]
        for name in PATH_IDS
    }
    requires_path_id = {
        name: is_kind(*path_kinds)
        for name, path_kinds in kinds_by_path_id.items()
        if path_kinds
    }
    uses_key = {name: is_kind(*_kinds_using_key(name, kinds)) for name in keys}
    has_body = is_kind(*[kind for kind in kinds if KINDS[kind].keys])
    body_map = F.col("sent")

    parsed_df = raw_df.withColumn(
        "sent", F.when(has_body, parse_string_object(F.col("body")))
    ).withColumns(
        {
            f"sent_{name}": F.when(
                uses_key[name], _parse_body_value(body_map[name], key)
            )
            for name, key in keys.items()
        }
    )
    error_code = first_matching_name(
        {
            "UNKNOWN_KIND": ~is_kind(*kinds),
            "MISSING_ID": any_of(
                is_required & F.col(name).isNull()
                for name, is_required in requires_path_id.items()
            ),
            "BAD_JSON": has_body & body_map.isNull(),
            "MISSING_KEY": any_of(
                uses_key[name] & body_map[name].isNull()
                for name in keys
                if keys[name].default is None
            ),
            "BAD_INTEGER": any_of(
                uses_key[name] & F.col(f"sent_{name}").isNull()
                for name in keys
                if keys[name].type in (ID, INT)
            ),
        }
    )

    is_valid = F.col("error").isNull()
    typed_cols = {
        key.column: F.when(is_valid, F.col(f"sent_{name}"))
        for name, key in keys.items()
    }
    typed_cols |= {
        name: F.when(is_required, F.col(name)).otherwise(typed_cols.get(name))
        for name, is_required in requires_path_id.items()
    }
    return parsed_df.withColumn("error", error_code).select(
        "seq",
        "requested_at",
        "kind",
        "error",
        *[typed_cols[name].alias(name) for name in VALUE_TYPES if name in typed_cols],
        F.when(~is_valid, F.col("body")).alias("body"),
    )


def _kinds_using_key(key: str, kinds: Iterable[str]) -> list[str]:
    return [kind for kind in kinds if key in KINDS[kind].keys]


def _parse_body_value(raw_value: Column, key: BodyKey) -> Column:
    value = (
        raw_value if key.default is None else F.coalesce(raw_value, F.lit(key.default))
    )
    # Clients send "1" for true; any other string, including "true", means false.
    return value == "1" if key.type == BOOLEAN else parse_value(value, key.type)


def parse_new_requests(base: Snapshot, raw_df: DataFrame) -> DataFrame:
    """Deduplicate and parse the raw requests that are not yet in the store."""
    return materialize(
        parse(
            deduplicate_requests(
                base.unseen(raw_df, "seq", TYPED_REQUESTS, QUARANTINED_REQUESTS)
            )
        )
    )


def build_landing_writes(parsed_df: DataFrame) -> dict[str, Write]:
    """Build writes that partition valid requests by kind and quarantine the rest with their raw body and error."""
    is_valid = F.col("error").isNull()
    return {
        TYPED_REQUESTS: Write(
            parsed_df.filter(is_valid).drop("error", "body"), section=F.col("kind")
        ),
        QUARANTINED_REQUESTS: Write(
            parsed_df.filter(~is_valid).select(*REQUESTS_SCHEMA.names, "error")
        ),
    }
