"""Jobs that analyze customers, categories and products over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from earshot.functions.periods import RECENT_DAYS, is_recent
from earshot.functions.scores import is_complaint
from earshot.operators import (
    cohorts,
    estimates,
    insights,
    journeys,
    trends,
    within_calls,
)
from earshot.operators.labels import with_caller_words
from earshot.plans.tables import Data, Tables
from earshot.semantic.model import CALL_METRICS, build_aggregates
from earshot.semantic.reports import get_max_date


def product_scorecard(spark: SparkSession, data: Data) -> DataFrame:
    """Report sales, mentions and complaints for each product."""
    tables = Tables.of(spark, data)
    labelled = tables.labelled(tables.product, *tables.labellers)
    return trends.build_product_scorecard(labelled, tables.purchases, tables.products)


def owner_complaints(spark: SparkSession, data: Data) -> DataFrame:
    """Count each product's complaints, in total and from callers who had purchased it."""
    tables = Tables.of(spark, data)
    labelled = tables.labelled(tables.sentiment, tables.product)
    return journeys.complaints_by_ownership(labelled, tables.purchases)


def topic_sentence_sentiment(spark: SparkSession, data: Data) -> DataFrame:
    """Compute sentence-level sentiment by category, to account for multi-topic calls."""
    tables = Tables.of(spark, data)
    return within_calls.compute_topic_sentiment(
        tables.transcripts, tables.category, tables.sentiment
    )


def mood_shift_within_calls(spark: SparkSession, data: Data) -> DataFrame:
    """Compare callers' opening and closing sentiment to find the categories where it shifts."""
    tables = Tables.of(spark, data)
    return within_calls.compute_sentiment_shifts(
        tables.transcripts, tables.category, tables.sentiment
    )


def monthly_category_sentiment(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate call metrics by category and month, with the month-over-month sentiment change."""
    dated_calls = Tables.of(spark, data).enriched(col("call_date").isNotNull())
    month = trunc("call_date", "month").alias("month_start")
    monthly = dated_calls.groupBy(month, "call_category").agg(
        *build_aggregates(*CALL_METRICS)
    )
    return trends.with_monthly_change(monthly)


def explain_sentiment_change(
    spark: SparkSession, data: Data, days: int = RECENT_DAYS
) -> DataFrame:
    """Decompose the recent sentiment change by category, product, region and loyalty tier."""
    tables = Tables.of(spark, data)
    call_date = col("call_date")
    as_of = tables.latest_call_day()
    calls = tables.enriched(is_recent(call_date, as_of, 2 * days), product=True)
    dimensions = ["call_category", "region", "loyalty_tier", "product_name"]
    return trends.decompose_sentiment_change(
        calls, is_recent(call_date, as_of, days), dimensions
    )


def signup_cohort_health(spark: SparkSession, data: Data) -> DataFrame:
    """Report retention, spend and complaints for each monthly signup cohort."""
    tables = Tables.of(spark, data)
    dates = tables.calls.select("call_date").union(
        tables.purchases.select("purchase_date")
    )
    labelled = tables.labelled(tables.sentiment)
    return cohorts.cohort_health(
        tables.customers, tables.purchases, labelled, get_max_date(dates)
    )


def complaint_spikes(spark: SparkSession, data: Data) -> DataFrame:
    """Detect the days on which a category's complaints spiked above their rolling baseline."""
    tables = Tables.of(spark, data)
    return trends.detect_complaint_spikes(tables.labelled(*tables.labellers))


def customer_trend_history(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill each customer's average sentiment and trend for every month in which they called."""
    return insights.trend_history(
        Tables.of(spark, data).enriched_for_rollup(category=False)
    )


def sentiment_transitions(spark: SparkSession, data: Data) -> DataFrame:
    """Count sentiment transitions between a customer's consecutive calls, by the earlier call's category."""
    tables = Tables.of(spark, data)
    labelled = insights.prune_unused_transcripts(
        tables.labelled(*tables.labellers), keys_like=tables.calls
    )
    return journeys.sentiment_transitions(labelled)


def repeat_contact_rate(
    spark: SparkSession, data: Data, within_days: int = 7
) -> DataFrame:
    """Measure how often customers call again about the same category within `within_days` days."""
    tables = Tables.of(spark, data)
    return journeys.repeat_contacts(
        tables.labelled(tables.category, tables.sentiment), within_days
    )


def last_purchase_before_call(spark: SparkSession, data: Data) -> DataFrame:
    """Enrich each call with the customer's latest purchase and total spend as of the call date."""
    tables = Tables.of(spark, data)
    return journeys.with_purchase_history(
        tables.calls.drop("transcript"), tables.purchases
    )


def spend_around_last_complaint(
    spark: SparkSession, data: Data, days: int = 90
) -> DataFrame:
    """Compare customers' spend before and after their last complaint, by complaint category."""
    tables = Tables.of(spark, data)
    as_of = get_max_date(tables.purchases, "purchase_date")
    return journeys.spend_around_complaints(
        tables.insights(), tables.purchases, as_of, days
    )


def approx_distinct_callers(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate how many customers called and complained about each category, by month."""
    tables = Tables.of(spark, data)
    return estimates.distinct_callers(
        tables.labelled(tables.category, tables.sentiment)
    )


def approx_spend_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the median and upper quantiles of purchase amounts by tier and sentiment trend."""
    tables = Tables.of(spark, data)
    by = ["loyalty_tier", "sentiment_trend"]
    return estimates.spend_quantiles(
        tables.purchases, tables.insights(category=False), by
    )


def approx_frequent_complaint_phrases(spark: SparkSession, data: Data) -> DataFrame:
    """Find the most frequent caller trigrams in complaints, with approximate counts."""
    tables = Tables.of(spark, data)
    complaints = tables.sentiment(with_caller_words(tables.transcripts)).where(
        is_complaint()
    )
    return estimates.frequent_phrases(complaints)
