"""Member segmentation by borrowing frequency, recency and late-return rate."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.scratch import materialize_with_metrics
from lendlake.tables import Tables


def compute_borrowing_features(tables: Tables, today: date) -> DataFrame:
    """Compute the loan count, days since the last loan and fraction of late loans for each member with a loan."""
    is_late = F.coalesce("return_date", F.lit(today)) > F.col("due_date")
    features = tables.borrowings.groupBy("member_id").agg(
        F.count("*").alias("loan_count"),
        F.greatest(F.datediff(F.lit(today), F.max("borrow_date")), F.lit(0)).alias(
            "idle_days"
        ),
        (F.count_if(is_late) / F.count("*")).alias("late_share"),
    )
    return features.join(tables.members, "member_id", "left_semi")


def segment_members(
    tables: Tables, today: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each member's borrowing features with a k-means `segment`, fitted on features scaled to unit variance."""
    feature_cols = [F.log1p("loan_count"), F.log1p("idle_days"), F.col("late_share")]
    features, metrics = materialize_with_metrics(
        compute_borrowing_features(tables, today),
        members=F.count("*"),
        **{
            f"spread_{i}": F.stddev_pop(feature)
            for i, feature in enumerate(feature_cols)
        },
    )
    if not metrics["members"]:
        return features.withColumn("segment", F.lit(0))

    # Distances are translation invariant, so the features do not need mean centring.
    scaled_array = F.array(
        *[
            feature / (metrics[f"spread_{i}"] or 1.0)
            for i, feature in enumerate(feature_cols)
        ]
    )
    training_df = features.withColumn("features", array_to_vector(scaled_array))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(training_df)
    return model.transform(training_df).drop("features")
