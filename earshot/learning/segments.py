"""Customer segmentation using k-means on standardized sentiment, call volume and spending."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from earshot.cluster.storage import materialize

# Counts and monetary amounts are heavy-tailed, so they are log-transformed.
FEATURES = {
    "sentiment_z": "double(coalesce(avg_sentiment_score, 0))",
    "calls_z": "log1p(total_calls)",
    "transactions_z": "log1p(coalesce(total_transactions, 0))",
    "spend_z": "log1p(greatest(total_spend, 0))",
}


def segment_customers(
    insights: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's `FEATURES` as z-scores, along with a zero-based `segment`.

    Constant features are set to 0.
    """
    feature_exprs = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    raw_df = materialize(insights.selectExpr("customer_id", *feature_exprs))
    stats = raw_df.agg(
        *(struct(avg(n), stddev_pop(n)).alias(n) for n in FEATURES)
    ).first()
    z_scores = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if _has_variance(mean, stddev)
    }
    scaled_df = raw_df.withColumns(
        {name: z_scores.get(name, lit(0.0)) for name in FEATURES}
    )
    if not z_scores:
        return scaled_df.withColumn("segment", lit(0))
    features_df = scaled_df.withColumn("features", array_to_vector(array(*FEATURES)))
    kmeans = KMeans(
        k=num_segments, maxIter=50, tol=0.01, seed=seed, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _has_variance(mean: float | None, stddev: float | None) -> bool:
    """Return whether `stddev` exceeds the floating-point noise of a constant column."""
    return stddev is not None and stddev > 1e-12 * max(abs(mean), 1.0)
