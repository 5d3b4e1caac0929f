"""Jobs that produce the standard business reports.

`as_of` is the reference date for "this month" and "recent". It defaults to the latest call date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.cluster.ordering import preview
from earshot.functions.periods import RECENT_DAYS, in_month, is_recent
from earshot.plans.tables import Data, Tables
from earshot.semantic import reports


def lowest_sentiment_category(spark: SparkSession, data: Data) -> DataFrame:
    """Rank the call categories by average sentiment, lowest first."""
    return reports.rank_categories_by_sentiment(Tables.of(spark, data).enriched())


def top_positive_customers(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return the customers with the most positive calls."""
    return reports.get_most_positive_customers(
        Tables.of(spark, data).enriched(category=False), k
    )


def worst_product_sentiment(
    spark: SparkSession, data: Data, min_mentions: int = 1
) -> DataFrame:
    """Rank the products mentioned in calls by average sentiment, lowest first."""
    enriched = Tables.of(spark, data).enriched(category=False, product=True)
    return reports.rank_products_by_sentiment(enriched, min_mentions)


def top_complaints_this_month(
    spark: SparkSession, data: Data, as_of: date | None = None
) -> DataFrame:
    """Rank this month's complaints by category."""
    tables = Tables.of(spark, data)
    as_of = as_of or tables.latest_call_day()
    return reports.count_complaints_in_month(
        tables.enriched(in_month(col("call_date"), as_of)), as_of
    )


def recent_complaints(
    spark: SparkSession, data: Data, as_of: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Return recent negative calls with their transcript and customer profile, for follow-up."""
    tables = Tables.of(spark, data)
    as_of = as_of or tables.latest_call_day()
    recent_calls = tables.enriched(is_recent(col("call_date"), as_of, days))
    return reports.get_recent_complaints(recent_calls, as_of, days)


def recent_billing_summary(
    spark: SparkSession,
    data: Data,
    as_of: date | None = None,
    days: int = RECENT_DAYS,
    category: str = "Billing or Refund",
) -> DataFrame:
    """Summarize the volume, sentiment and typical content of recent billing calls."""
    tables = Tables.of(spark, data)
    as_of = as_of or tables.latest_call_day()
    recent_calls = tables.enriched(is_recent(col("call_date"), as_of, days))
    category_calls = recent_calls.where(col("call_category") == category)
    return reports.summarize_recent_calls(category_calls, tables.content, as_of, days)


def at_risk_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Flag customers with complaints and declining sentiment, ranked by spend within region."""
    return reports.find_at_risk_customers(Tables.of(spark, data).insights())


def preview_rows(
    spark: SparkSession, data: Data, table: str = "enriched_calls", n: int = 5
) -> DataFrame:
    """Return the first `n` rows of any raw or derived table, in a deterministic order.

    Stored tables are read as is. The two main derived tables are computed if they are not stored.
    """
    tables = Tables.of(spark, data)
    stored = tables.stored(table)
    name = table.rpartition(".")[2]
    if stored is not None:
        return preview(stored, n)
    if name == "customer_insights":
        return preview(tables.insights(complaint_text=True), n)
    if name != "enriched_calls":
        return preview(tables[name], n)
    # Every raw call yields a row and rows sort by call id first, so higher ids need no labelling.
    call_ids = [
        row.call_id for row in preview(tables.calls.select("call_id"), n).collect()
    ]
    id_filter = (
        col("call_id") <= call_ids[-1] if call_ids and None not in call_ids else None
    )
    return preview(tables.enriched(id_filter), n)
