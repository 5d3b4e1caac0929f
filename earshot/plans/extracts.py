"""Jobs that extract a subset of the calls or of the customer insights."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.cluster.ordering import latest_per_key
from earshot.functions.periods import RECENT_DAYS, in_month, is_recent
from earshot.functions.scores import is_complaint
from earshot.operators.enrichment import attach_profile
from earshot.operators.insights import (
    CALL_ORDER,
    call_rollup,
    prune_unused_transcripts,
    spend_rollup,
)
from earshot.operators.labels import label_calls
from earshot.plans.tables import Data, Tables
from earshot.schemas import CALL_COLUMNS, LABEL_COLUMNS
from earshot.semantic.view import with_insights


def negative_calls(spark: SparkSession, data: Data) -> DataFrame:
    """Return all complaints (enriched calls with negative sentiment)."""
    return Tables.of(spark, data).enriched().where(is_complaint())


def calls_in_month(
    spark: SparkSession, data: Data, as_of: date | None = None
) -> DataFrame:
    """Return the enriched calls in the month of `as_of` (default: the latest call date)."""
    tables = Tables.of(spark, data)
    return tables.enriched(
        in_month(col("call_date"), as_of or tables.latest_call_day())
    )


def recent_calls(
    spark: SparkSession, data: Data, as_of: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Return enriched calls in the `days` days up to `as_of` (default: the latest call date)."""
    tables = Tables.of(spark, data)
    return tables.enriched(
        is_recent(col("call_date"), as_of or tables.latest_call_day(), days)
    )


def calls_with_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Join each raw call to its customer's name, region and tier, without analyzing the text."""
    tables = Tables.of(spark, data)
    return attach_profile(tables.calls, tables.customers)


def calls_with_insights(
    spark: SparkSession,
    data: Data,
    columns: Sequence[str] = (
        "sentiment_trend",
        "last_negative_category",
        "total_spend",
    ),
) -> DataFrame:
    """Join the selected customer insight columns onto each enriched call."""
    return with_insights(*Tables.of(spark, data).enriched_and_insights(), columns)


def customer_sentiment(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate calls per customer, producing the insights table without the spend metrics."""
    return call_rollup(Tables.of(spark, data).enriched_for_rollup(complaint_text=True))


def spend_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate purchases per customer, including customers with no calls."""
    return spend_rollup(Tables.of(spark, data).purchases)


def latest_call(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's latest call with its labels. Only those calls are labelled."""
    tables = Tables.of(spark, data)
    calls = prune_unused_transcripts(
        tables.calls.dropna(subset="customer_id"), keep_latest=lit(True)
    )
    latest = latest_per_key(calls, ["customer_id"], CALL_ORDER)
    return label_calls(latest, *tables.labellers).select(*CALL_COLUMNS, *LABEL_COLUMNS)


def latest_negative_call(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's latest complaint (not always their latest call) with its category."""
    tables = Tables.of(spark, data)
    complaints = (
        tables.labelled(tables.sentiment).where(is_complaint()).select(*CALL_COLUMNS)
    )
    latest = latest_per_key(
        complaints.dropna(subset="customer_id"), ["customer_id"], CALL_ORDER
    )
    return label_calls(latest, tables.category).select(*CALL_COLUMNS, "call_category")
