"""Per-customer rollups of calls and purchases.

Every aggregate here, including the latest call, supports partial aggregation. Each table is
therefore shuffled once, and a skewed customer key contributes one row per task. Apply
`prune_unused_transcripts` to the calls first to avoid shuffling unneeded transcripts.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, trunc, when
from pyspark.sql.types import DecimalType

from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.sizes import fits_broadcast
from earshot.functions.scores import (
    is_complaint,
    rounded_mean,
    rounded_ratio,
    sentiment_score,
    trend,
)
from earshot.schemas import PROFILE_COLUMNS, TOTAL_TYPE

# Sort key for picking the latest call, with nulls lowest. Call IDs may not be in date order.
CALL_ORDER = ("call_date", "call_id", "transcript")


def prune_unused_transcripts(
    calls: DataFrame,
    keep_latest: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Null out most transcripts that are not needed to order a customer's calls.

    A transcript is kept if its (customer, date, ID) key is duplicated, or if it belongs to the
    customer's latest call matching `keep_latest`. These rows are found by an extra scan of the key
    columns; pass `keys_like` to scan a cheaper DataFrame of the same calls instead. If the scanned
    table is small enough to broadcast, pruning is not worthwhile and `calls` is returned unchanged.
    """
    key_source = calls if keys_like is None else keys_like
    if fits_broadcast(key_source):
        return calls
    key_cols = ["customer_id", "call_date", "call_id"]
    required_keys = (
        key_source.dropna(subset="customer_id")
        .groupBy(*key_cols)
        .count()
        .where("count > 1")
    )
    required_keys = required_keys.select(*key_cols)
    if keep_latest is not None:
        latest_keys = _group_by_customer(key_source.where(keep_latest)).agg(
            F.max(struct(*key_cols)).alias("key")
        )
        required_keys = required_keys.union(latest_keys.select("key.*"))
    return calls.withColumn(
        "transcript",
        when(bloom_filter_predicate(calls, required_keys), col("transcript")),
    )


def latest_call(*columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of `CALL_ORDER` and `columns` from the latest call matching `among`."""
    call = struct(*CALL_ORDER, *columns)
    return F.max(call if among is None else when(among, call))


def spend_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count, total and mean amount, and last purchase date per customer."""
    return _group_by_customer(purchases).agg(
        count("*").alias("total_transactions"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_spend"),
        rounded_mean(col("amount"), DecimalType(10, 2)).alias("avg_spend_per_txn"),
        F.max("purchase_date").alias("last_purchase_date"),
    )


def call_rollup(enriched_calls: DataFrame) -> DataFrame:
    """Return each caller's profile, counts, mean sentiment, trend, latest call and last complaint.

    Conflicting profiles are resolved by taking the minimum of each profile column.
    """
    aggregated = _group_by_customer(enriched_calls).agg(
        *(F.min(name).alias(name) for name in PROFILE_COLUMNS),
        count("*").alias("total_calls"),
        count_if(is_complaint()).alias("negative_call_count"),
        rounded_mean(sentiment_score()).alias("avg_sentiment_score"),
        latest_call("overall_sentiment", "call_category").alias("latest"),
        latest_call("call_category", among=is_complaint()).alias("complaint"),
    )
    return aggregated.select(
        "customer_id",
        *PROFILE_COLUMNS,
        "total_calls",
        "avg_sentiment_score",
        col("latest.overall_sentiment").alias("latest_call_sentiment"),
        col("latest.call_date").alias("latest_call_date"),
        col("latest.call_category").alias("latest_call_category"),
        _sentiment_trend("latest.overall_sentiment"),
        "negative_call_count",
        col("complaint.call_date").alias("last_negative_date"),
        col("complaint.call_category").alias("last_negative_category"),
        col("complaint.transcript").alias("last_negative_transcript"),
    )


def customer_insights(enriched_calls: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join the call and spend rollups into one row per caller, with null spend for non-buyers."""
    return call_rollup(enriched_calls).join(
        spend_rollup(purchases), "customer_id", "left"
    )


def polarity_insights(enriched_calls: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build customer insights from numeric sentiment, treating polarity below 0 as a complaint."""
    polarity = col("sentiment_polarity")
    aggregated = _group_by_customer(enriched_calls).agg(
        count("*").alias("total_calls"),
        rounded_mean(polarity).alias("avg_polarity"),
        latest_call("sentiment_polarity")["sentiment_polarity"].alias(
            "latest_polarity"
        ),
        latest_call("call_category", "product_name", among=polarity < 0).alias(
            "complaint"
        ),
    )
    return aggregated.select(
        "customer_id",
        "total_calls",
        "avg_polarity",
        "latest_polarity",
        trend(col("latest_polarity"), col("avg_polarity")).alias("sentiment_trend"),
        col("complaint.call_date").alias("last_negative_date"),
        col("complaint.call_category").alias("last_negative_category"),
        col("complaint.product_name").alias("last_negative_product"),
    ).join(spend_rollup(purchases), "customer_id", "left")


def trend_totals(labelled_calls: DataFrame) -> DataFrame:
    """Compute each caller's totals and latest call as incrementally mergeable aggregates."""
    return _group_by_customer(labelled_calls).agg(
        count("*").alias("total_calls"),
        count_if(is_complaint()).alias("negative_call_count"),
        F.sum(sentiment_score()).alias("score_total"),
        count(sentiment_score()).alias("scored_calls"),
        latest_call("overall_sentiment").alias("latest"),
    )


def add_trend_totals(totals: DataFrame) -> DataFrame:
    """Merge the rows of `trend_totals` that belong to the same caller."""
    sums = (
        F.sum(name).alias(name) for name in totals.drop("customer_id", "latest").columns
    )
    return totals.groupBy("customer_id").agg(*sums, F.max("latest").alias("latest"))


def trend_from_totals(totals: DataFrame) -> DataFrame:
    """Derive each caller's counts, average sentiment and trend from `trend_totals` output."""
    return totals.select(
        "customer_id",
        "total_calls",
        "negative_call_count",
        rounded_ratio(col("score_total"), col("scored_calls")).alias(
            "avg_sentiment_score"
        ),
        col("latest.call_date").alias("latest_call_date"),
        col("latest.overall_sentiment").alias("latest_call_sentiment"),
    ).select("*", _sentiment_trend("latest_call_sentiment"))


def trend_history(enriched_calls: DataFrame) -> DataFrame:
    """Return each caller's running totals and trend as of the end of every month they called in.

    Calls are pre-aggregated by month, so each window partition has at most one row per month.
    """
    monthly_totals = (
        enriched_calls.dropna(subset=["customer_id", "call_date"])
        .groupBy("customer_id", trunc("call_date", "month").alias("month_start"))
        .agg(
            count("*").alias("calls_in_month"),
            count_if(is_complaint()).alias("complaints"),
            F.sum(sentiment_score()).alias("score_total"),
            count(sentiment_score()).alias("scored_calls"),
            latest_call("overall_sentiment")["overall_sentiment"].alias(
                "latest_call_sentiment"
            ),
        )
    )

    def running_total(column: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy("customer_id").orderBy("month_start")
        )

    return monthly_totals.select(
        "customer_id",
        "month_start",
        "calls_in_month",
        running_total("calls_in_month").alias("total_calls"),
        running_total("complaints").alias("negative_call_count"),
        rounded_ratio(
            running_total("score_total"), running_total("scored_calls")
        ).alias("avg_sentiment_score"),
        "latest_call_sentiment",
    ).select("*", _sentiment_trend("latest_call_sentiment"))


def _group_by_customer(df: DataFrame) -> GroupedData:
    return df.where(col("customer_id").isNotNull()).groupBy("customer_id")


def _sentiment_trend(latest_label_col: str) -> Column:
    direction = trend(sentiment_score(latest_label_col), col("avg_sentiment_score"))
    return direction.alias("sentiment_trend")
