"""Format column values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.schema import TEXT

# Labels and formats that report users expect.
DATE_FORMAT = "dd MMM yyyy"
NO_DATE = "–"
CURRENCY = "Rs. "
ON_TIME = "On time"


def format_text(column: str) -> Column:
    """Cast the column to a string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast(TEXT), F.lit(""))


def format_date(column: str) -> Column:
    return F.coalesce(F.date_format(column, DATE_FORMAT), F.lit(NO_DATE))


def format_money(column: str, currency: str = CURRENCY) -> Column:
    """Format an amount in whole currency units without separators, rounding half away from zero."""
    return F.concat(F.lit(currency), F.round(column).cast(TEXT))


def format_lateness(days_column: str, suffix: str) -> Column:
    return F.when(
        F.col(days_column) > 0, F.concat(format_text(days_column), F.lit(suffix))
    ).otherwise(ON_TIME)


def format_boolean(condition: Column, if_true: str, if_false: str) -> Column:
    return F.when(condition, if_true).otherwise(if_false)
