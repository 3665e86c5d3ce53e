"""Forecast each category's daily loans, for staffing and purchasing.

All categories share one curve of trend, weekday and seasonality, fitted to the daily totals, which have
enough volume to estimate it. A category's forecast is that curve scaled to its own recent demand.
"""

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.frames import date_range, union_all
from lendlake.scratch import materialize, materialize_with_metrics
from lendlake.tables import Tables

SEASONAL_PERIOD_DAYS = (365.25, 365.25 / 2)
# Half-lives, in days, of the recency weights for the shared curve and for each category's level.
CURVE_HALF_LIFE = 365
LEVEL_HALF_LIFE = 21
# L2 regularization keeps trend and seasonality near zero until there is enough history to estimate them.
RIDGE_PENALTY = 0.0003


def forecast_category_demand(
    tables: Tables, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual loans per category and day from `start`, training only on earlier days."""
    end = start + timedelta(horizon_days - 1)
    demand = materialize(
        tables.borrowings.filter(F.col("borrow_date") <= end)
        .groupBy("book_id", F.col("borrow_date").alias("day"))
        .count()
        .join(tables.books, "book_id")
        .groupBy("category_id", "day")
        .agg(F.sum("count").alias("loans"))
    )
    recency = _recency_weight(start, LEVEL_HALF_LIFE)
    curve, metrics = materialize_with_metrics(
        _fit_total_demand_curve(demand, start, end),
        loans=F.sum(recency * F.col("expected")),
    )
    levels = demand.groupBy("category_id").agg(
        (F.sum(recency * F.col("loans")) / metrics["loans"]).alias("level")
    )
    return (
        tables.categories.join(levels, "category_id", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(curve, "day")
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("loans").alias("actual_loans"),
            (F.zeroifnull("level") * F.col("expected")).alias("forecast_loans"),
        )
    )


def _recency_weight(start: date, half_life: int) -> Column:
    """Return an exponential decay weight for each day before `start`, and null for forecast days."""
    return F.when(
        F.col("day") < start, F.pow(0.5, F.datediff(F.lit(start), "day") / half_life)
    )


def _fit_total_demand_curve(demand: DataFrame, start: date, end: date) -> DataFrame:
    """Fit a ridge regression to log daily totals before `start` and return each day's `expected` total loans.

    Each day is weighted by its week's loan volume, since the logarithm of a small count is noisy. As a
    result, weeks without loans need no rows, and an isolated early loan does not distort the fit.
    """
    age = F.datediff(F.lit(start), "day")
    week = F.col("week")
    features = {
        "trend": F.pow(0.5, age / CURVE_HALF_LIFE),
        "slow_trend": F.pow(0.5, age / (4 * CURVE_HALF_LIFE)),
    }
    features |= {
        f"weekday_{number}": (F.weekday("day") == number).cast("double")
        for number in range(7)
    }
    for index, period in enumerate(SEASONAL_PERIOD_DAYS):
        angle = age * (2 * math.pi / period)
        features |= {f"sin_{index}": F.sin(angle), f"cos_{index}": F.cos(angle)}

    daily_totals = (
        demand.filter(F.col("day") < start)
        .groupBy("day")
        .agg(F.sum("loans").alias("loans"))
    )
    required_days = union_all(
        [
            daily_totals,
            date_range(demand.sparkSession, start - timedelta(1), end, "day"),
        ]
    )
    weekly_totals = required_days.groupBy(
        F.ceil(age / 7).cast("int").alias("week")
    ).agg(F.zeroifnull(F.sum("loans")).alias("volume"))
    week_dates = F.sequence(
        F.date_sub(F.lit(start), 7 * week), F.date_sub(F.lit(start), 7 * week - 6)
    )
    days = weekly_totals.withColumn("day", F.explode(week_dates)).join(
        daily_totals, "day", "left"
    )
    weight = _recency_weight(start, CURVE_HALF_LIFE) * (F.col("volume") + 1)
    training_cols = {"label": F.log1p(F.zeroifnull("loans")), "weight": weight}
    days = materialize(days.withColumns(features | training_cols))
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(days)
    regression = LinearRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        solver="normal",
    )
    model = regression.fit(examples.dropna(subset="weight"))
    return model.transform(examples).select(
        "day", F.exp("prediction").alias("expected")
    )
