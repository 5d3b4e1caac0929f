"""Category and product trends: sentiment changes, daily complaint spikes and product scorecards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from earshot.functions.scores import is_complaint, rounded_ratio, sentiment_score
from earshot.schemas import SCORE_TYPE, TOTAL_TYPE


def with_monthly_change(monthly: DataFrame) -> DataFrame:
    """Add month-over-month `sentiment_change`; null if the previous calendar month is missing."""
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("call_category").orderBy(month_index).rangeBetween(-1, -1)
    )
    change = col("avg_sentiment") - F.max("avg_sentiment").over(prev_month_window)
    return monthly.withColumn("sentiment_change", change.cast(SCORE_TYPE))


def decompose_sentiment_change(
    enriched: DataFrame, is_recent: Column, dimensions: Sequence[str]
) -> DataFrame:
    """Decompose the change in mean score between earlier and recent calls, for each dimension.

    A group's `mix_effect` comes from the change in its share of the calls, and its `mood_effect`
    from the change in its own mean (Kitagawa, "Components of a difference between two rates",
    1955). Within a dimension the effects sum to the total change. A group missing from one period
    uses its mean from the other. The result is empty if either period has no scored calls.
    """
    periods = {"earlier": ~col("recent"), "recent": col("recent")}
    scored = enriched.select(
        *dimensions, is_recent.alias("recent"), sentiment_score().alias("score")
    )
    group_stats = (
        scored.dropna(subset="score")
        .unpivot(["recent", "score"], list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            *(
                count_if(in_period).alias(f"{name}_calls")
                for name, in_period in periods.items()
            ),
            *(
                avg(when(in_period, col("score"))).alias(name)
                for name, in_period in periods.items()
            ),
        )
    )
    old_share, new_share = (
        try_divide(
            f"{name}_calls",
            F.sum(f"{name}_calls").over(Window.partitionBy("dimension")),
        )
        for name in periods
    )
    old_mean = coalesce("earlier", "recent")
    new_mean = coalesce("recent", "earlier")
    return group_stats.select(
        *group_stats.drop(*periods).columns,
        ((new_share - old_share) * (old_mean + new_mean) / 2).alias("mix_effect"),
        ((new_mean - old_mean) * (old_share + new_share) / 2).alias("mood_effect"),
    ).dropna(subset="mix_effect")


def detect_complaint_spikes(
    labelled: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_complaints: int = 5,
) -> DataFrame:
    """Return the days on which a category's complaints exceed `factor` times its baseline.

    The `baseline` is the daily mean over the preceding `baseline_days`. Days without complaints
    count as 0.
    """
    baseline_window = (
        Window.partitionBy("call_category")
        .orderBy(unix_date("call_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_count = col("complaints")
    baseline_total = col("earlier")
    return (
        labelled.where(is_complaint())
        .dropna(subset=["call_category", "call_date"])
        .groupBy("call_category", "call_date")
        .agg(
            count("*").alias("complaints"),
            count_distinct("customer_id").alias("affected_customers"),
        )
        .withColumn(
            "earlier", coalesce(F.sum(daily_count).over(baseline_window), lit(0))
        )
        .where(
            (daily_count >= min_complaints)
            & (daily_count * baseline_days > factor * baseline_total)
        )
        .select(
            "call_category",
            "call_date",
            "complaints",
            (baseline_total / baseline_days).alias("baseline"),
            "affected_customers",
        )
    )


def build_product_scorecard(
    labelled: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales, mentions and complaints per 1,000 purchases for every catalog product."""
    sales = purchases.groupBy("product_name").agg(
        count("*").alias("purchase_count"), F.sum("amount").alias("revenue")
    )
    category_sort_key = when(
        col("call_category").isNotNull() & (col("complaints") > 0),
        struct(-col("complaints"), "call_category"),
    )
    call_stats = (
        labelled.groupBy("product_name", "call_category")
        .agg(count("*").alias("mentions"), count_if(is_complaint()).alias("complaints"))
        .groupBy("product_name")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("complaints").alias("complaints"),
            F.min(category_sort_key)["call_category"].alias("top_complaint_category"),
        )
    )
    complaint_rate = rounded_ratio(
        1000 * col("complaints"), col("purchase_count"), TOTAL_TYPE
    )
    return (
        products.join(sales, "product_name", "left")
        .join(call_stats, "product_name", "left")
        .fillna(0, ["purchase_count", "mentions", "complaints"])
        .select(
            "product_name",
            "product_category",
            "purchase_count",
            "revenue",
            "mentions",
            "complaints",
            complaint_rate.alias("complaints_per_1000"),
            "top_complaint_category",
        )
    )
