"""Standard business reports built from the derived tables.

"This month" and "recent" are relative to a caller-supplied `as_of` date, usually `get_max_date`
of the calls, so reports on historical data are reproducible regardless of the run date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    struct,
    trunc,
)

from earshot.cluster.ordering import rank_small_table, rank_within_groups, top_k
from earshot.cluster.storage import materialize
from earshot.functions.periods import RECENT_DAYS, day_literal, in_month, is_recent
from earshot.functions.scores import is_complaint, is_sentiment
from earshot.operators.labels import label_calls
from earshot.operators.summaries import build_digests
from earshot.operators.terms import ContentWordLabeller
from earshot.semantic.model import CALL_METRICS, build_aggregates


def get_max_date(df: DataFrame, column: str = "call_date") -> date | None:
    """Return the maximum date in the column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def rank_categories_by_sentiment(enriched_df: DataFrame) -> DataFrame:
    """Rank categories by average sentiment, lowest first."""
    metrics = ["total_calls", "avg_sentiment"]
    categorized_df = enriched_df.dropna(subset="call_category")
    metrics_df = categorized_df.groupBy("call_category").agg(
        *build_aggregates(*metrics)
    )
    ranked_df = rank_small_table(metrics_df, ["avg_sentiment", "call_category"])
    return ranked_df.select("call_category", "rank", *metrics)


def rank_products_by_sentiment(
    enriched_df: DataFrame, min_mentions: int = 1
) -> DataFrame:
    """Rank products with at least `min_mentions` calls by average sentiment, lowest first."""
    metrics = ["negative_call_count", "avg_sentiment"]
    metrics_df = (
        enriched_df.dropna(subset="product_name")
        .groupBy("product_name")
        .agg(count("*").alias("mentions"), *build_aggregates(*metrics))
        .where(col("mentions") >= min_mentions)
    )
    ranked_df = rank_small_table(metrics_df, ["avg_sentiment", "product_name"])
    return ranked_df.select("product_name", "rank", "mentions", *metrics)


def get_most_positive_customers(enriched_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by positive calls, grouped by ID as names are not unique."""
    metrics = ["positive_call_count", "avg_sentiment"]
    metrics_df = (
        enriched_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("customer_name").alias("customer_name"), *build_aggregates(*metrics))
        .where("positive_call_count > 0")
    )
    ranked_df = top_k(metrics_df, [*map(desc, metrics), "customer_id"], k)
    return ranked_df.select("customer_id", "rank", "customer_name", *metrics)


def count_complaints_in_month(enriched_df: DataFrame, as_of: date | None) -> DataFrame:
    """Count complaints per category in the calendar month of `as_of` and rank by count."""
    counts_df = (
        enriched_df.where(is_complaint() & in_month(col("call_date"), as_of))
        .groupBy("call_category")
        .agg(count("*").alias("complaints"))
    )
    month_start = trunc(day_literal(as_of), "month").alias("month_start")
    ranked_df = rank_small_table(
        counts_df, [desc("complaints"), asc_nulls_last("call_category")]
    )
    return ranked_df.select("call_category", "rank", month_start, "complaints")


def get_recent_complaints(
    enriched_df: DataFrame, as_of: date | None, days: int = RECENT_DAYS
) -> DataFrame:
    """Return recent complaints with their transcript, customer profile and age in `days_ago`."""
    recent_df = enriched_df.where(
        is_complaint() & is_recent(col("call_date"), as_of, days)
    )
    days_ago = datediff(day_literal(as_of), "call_date")
    return recent_df.withColumn("days_ago", days_ago).drop("overall_sentiment")


def summarize_recent_calls(
    enriched_df: DataFrame,
    content_labeller: ContentWordLabeller,
    as_of: date | None,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Summarize recent calls in one row: window bounds, metrics, sentiment counts and a digest."""
    end_date = day_literal(as_of)
    window_bounds = [
        date_sub(end_date, days - 1).alias("window_start"),
        end_date.alias("window_end"),
    ]
    recent_df = enriched_df.where(is_recent(col("call_date"), as_of, days))
    return summary(recent_df, content_labeller).select(*window_bounds, "*")


def summary(
    enriched_df: DataFrame,
    content_labeller: ContentWordLabeller,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return metrics, sentiment counts and a text `digest`, either overall or per group."""
    # Wrap the grouping columns in a struct to make the join key null-safe.
    group_key = {"_group": struct(*group_by)} if group_by else {}
    calls_df = enriched_df.withColumns(group_key).select(
        *group_key, "call_id", "overall_sentiment", "transcript"
    )
    calls_df = materialize(calls_df)
    sentiment_counts = (
        count_if(is_sentiment(s)).alias(f"{s}_call_count") for s in ("neutral", "mixed")
    )
    metrics_df = calls_df.groupBy(*group_key).agg(
        *build_aggregates(*CALL_METRICS), *sentiment_counts
    )
    digests_df = build_digests(
        label_calls(calls_df, content_labeller), list(group_key), content_labeller
    )
    if not group_by:
        return metrics_df.withColumn("digest", digests_df.scalar())
    return metrics_df.join(digests_df, "_group", "left").selectExpr(
        "_group.*", "* EXCEPT (_group)"
    )


def find_at_risk_customers(insights_df: DataFrame) -> DataFrame:
    """Return customers with complaints and declining sentiment, ranked by spend per region."""
    at_risk_df = insights_df.where(
        "sentiment_trend = 'TRENDING DOWN' AND negative_call_count > 0"
    )
    at_risk_df = at_risk_df.select(
        "customer_id",
        "customer_name",
        "region",
        "loyalty_tier",
        "avg_sentiment_score",
        "negative_call_count",
        "last_negative_date",
        "last_negative_category",
        "total_spend",
    )
    sort_keys = [desc_nulls_last("total_spend"), "customer_id"]
    return rank_within_groups(at_risk_df, "region", sort_keys, "spend_rank")
