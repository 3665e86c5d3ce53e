"""Predict the probability that a new loan is returned late, for targeting reminders."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import normalize_text
from lendlake.operators.frames import union_all
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize
from lendlake.tables import Tables

# Pseudocounts of late and on-time loans, which smooth the odds for members with little history.
PRIOR_LATE, PRIOR_PUNCTUAL = 1.0, 3.0

_CATEGORICAL = ["member_type", "category_id", "loan_length"]
_FEATURES = [*_CATEGORICAL, "log_length", "habit"]


def is_late() -> Column:
    return F.coalesce(F.col("return_date") > F.col("due_date"), F.lit(True))


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on the member's return history, member type, book category and loan length."""

    records: DataFrame
    regression: PipelineModel

    @classmethod
    def learn(cls, tables: Tables, cutoff: date, model_dir: str) -> Self:
        """Train on loans borrowed and due before `cutoff`, and save the model to a new directory, `model_dir`."""
        train_loans = tables.borrowings.filter(
            (F.col("borrow_date") < cutoff) & (F.col("due_date") < cutoff)
        )
        train_loans = train_loans.withColumn("label", is_late().cast("int"))
        label_counts = F.sum("label").alias("late"), F.sum(1 - F.col("label")).alias(
            "punctual"
        )
        train_loans.groupBy("member_id").agg(*label_counts).write.parquet(
            f"{model_dir}/records"
        )
        history = _read_member_history(tables.spark, model_dir)
        # Exclude each loan from its own member's history to avoid target leakage.
        leave_one_out = {
            "late": F.col("late") - F.col("label"),
            "punctual": F.col("punctual") - (1 - F.col("label")),
        }
        examples = (
            _join_loan_features(tables, train_loans, history)
            .withColumns(leave_one_out)
            .withColumns(_derived_features())
        )
        # Add one featureless example per label so the fit is defined even for empty or single-class training data.
        dummy_examples = tables.spark.range(2, numPartitions=1).select(
            F.col("id").alias("label"), F.lit(1).alias("count")
        )
        weighted_examples = materialize(
            union_all([examples.groupBy(*_FEATURES, "label").count(), dummy_examples])
        )
        stages = [
            FeatureHasher(
                inputCols=_FEATURES,
                categoricalCols=_CATEGORICAL,
                outputCol="features",
                numFeatures=2**14,
            ),
            LogisticRegression(weightCol="count", regParam=0.001, maxIter=30, tol=1e-4),
        ]
        Pipeline(stages=stages).fit(weighted_examples).save(f"{model_dir}/regression")
        return cls.load(tables.spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            _read_member_history(spark, model_dir),
            PipelineModel.load(f"{model_dir}/regression"),
        )

    def score(self, tables: Tables, loans: DataFrame) -> DataFrame:
        """Add `late_probability`, using only features available when the loan is made."""
        scored = self.regression.transform(
            _join_loan_features(tables, loans, self.records).withColumns(
                _derived_features()
            )
        )
        return scored.select(
            *loans.columns, vector_to_array("probability")[1].alias("late_probability")
        )


def _read_member_history(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema("member_id long, late long, punctual long").parquet(
        f"{model_dir}/records"
    )


def _join_loan_features(
    tables: Tables, loans: DataFrame, history: DataFrame
) -> DataFrame:
    member_types = tables.members.select(
        "member_id", normalize_text("member_type").alias("member_type")
    )
    with_member = join_summary(
        loans, member_types.join(history, "member_id", "full"), ["member_id"]
    )
    return with_member.join(
        tables.books.select("book_id", "category_id"), "book_id", "left"
    )


def _derived_features() -> dict[str, Column]:
    """Build the late-return log-odds, the categorical loan length, and its signed log for rare or unseen lengths."""
    odds = (F.zeroifnull("late") + PRIOR_LATE) / (
        F.zeroifnull("punctual") + PRIOR_PUNCTUAL
    )
    length = F.datediff("due_date", "borrow_date")
    return {
        "habit": F.log(odds),
        "loan_length": length,
        "log_length": F.signum(length) * F.log1p(F.abs(length)),
    }
