"""Group member accounts into households by shared phone number or address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.loans import to_money
from lendlake.functions.text import normalize_text
from lendlake.operators.components import connected_components
from lendlake.operators.lookups import join_summary
from lendlake.reports.fines import fines_per_member
from lendlake.tables import Tables

MIN_PHONE_DIGITS = 7


def member_households(tables: Tables) -> DataFrame:
    """Return each member's household, identified by its smallest member id, with its size and unpaid fines."""
    components = connected_components(_build_contact_edges(tables.members)).toDF(
        "member_id", "component"
    )
    members = tables.members.join(components, "member_id", "left").select(
        "member_id", F.coalesce("component", "member_id").alias("component")
    )
    households = (
        members.join(fines_per_member(tables), "member_id", "left")
        .groupBy("component")
        .agg(
            F.min("member_id").alias("household_id"),
            F.count("*").alias("household_size"),
            to_money(F.sum("pending_fine")).alias("household_pending"),
        )
    )
    return join_summary(members, households, ["component"], "inner").drop("component")


def _build_contact_edges(members: DataFrame) -> DataFrame:
    """Link members who share a contact to the smallest id among them, giving the same components as all pairs."""
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    address = normalize_text("address")
    contact_keys = F.array(
        F.when(
            F.length(phone_digits) >= MIN_PHONE_DIGITS,
            F.concat(F.lit("phone "), phone_digits),
        ),
        F.when(address != "", F.concat(F.lit("address "), address)),
    )
    contacts = members.select(
        "member_id", F.explode(contact_keys).alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("member_id").alias("first"), F.count("*").alias("sharers")
    )
    edges = join_summary(
        contacts, contact_stats.filter(F.col("sharers") > 1), ["contact"], "inner"
    )
    return edges.filter(F.col("member_id") != F.col("first")).select(
        "member_id", "first"
    )
