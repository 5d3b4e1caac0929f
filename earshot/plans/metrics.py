"""Jobs that query the semantic layer's metrics. Keyword arguments accept names or synonyms."""

from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from earshot.plans.tables import Data, Tables
from earshot.semantic.model import (
    CALL_METRICS,
    CUSTOMER_METRICS,
    CUSTOMERS,
    DIMENSIONS,
    GRAINS,
)
from earshot.semantic.requests import Filters, between, mentions
from earshot.semantic.view import GROUPED_BY

ALL_METRICS = CALL_METRICS + CUSTOMER_METRICS

_PERIOD_METRICS = (*CALL_METRICS, "complaint_percent", "total_customers", "total_spend")
_CALL_DIMENSIONS = (
    "call_category",
    "overall_sentiment",
    "call_date",
    "customer_name",
    "region",
    "loyalty_tier",
)
_CUSTOMER_DIMENSIONS = tuple(d.name for d in DIMENSIONS if d.table == CUSTOMERS)
_REFUNDS_SINCE_2025 = MappingProxyType(
    {"call_date": between(date(2025, 1, 1)), "transcript": mentions("refund")}
)
_REGION_AND_CATEGORY = MappingProxyType(
    {
        "both": ("region", "call_category"),
        "region": ("region",),
        "category": ("call_category",),
        "none": (),
    }
)


def metrics_overall(spark: SparkSession, data: Data) -> DataFrame:
    """Compute all eight metrics over the full dataset, each at its own grain."""
    return Tables.of(spark, data).view().query(ALL_METRICS)


def semantic_facts(spark: SparkSession, data: Data) -> DataFrame:
    """Return each call's sentiment score along with its customer's average score."""
    return Tables.of(spark, data).view().facts()


def metrics_by_call_dimension(
    spark: SparkSession,
    data: Data,
    metrics: Sequence[str] = CALL_METRICS,
    dimensions: Sequence[str] = _CALL_DIMENSIONS,
    where: Filters | None = None,
) -> DataFrame:
    """Aggregate call metrics by each call dimension separately, in a single pass."""
    return Tables.of(spark, data).view().each_dimension(metrics, dimensions, where)


def metrics_filtered(
    spark: SparkSession,
    data: Data,
    metrics: Sequence[str] = CALL_METRICS,
    by: Sequence[str] = ("region", "loyalty_tier"),
    where: Filters = _REFUNDS_SINCE_2025,
) -> DataFrame:
    """Compute filtered call metrics (default: refund calls since 2025, by region and tier)."""
    return Tables.of(spark, data).view().query(metrics, by, where)


def metrics_by_customer_dimension(
    spark: SparkSession,
    data: Data,
    metrics: Sequence[str] = CUSTOMER_METRICS,
    dimensions: Sequence[str] = _CUSTOMER_DIMENSIONS,
    where: Filters | None = None,
) -> DataFrame:
    """Aggregate customer metrics by each customer dimension separately, in a single pass."""
    return Tables.of(spark, data).view().each_dimension(metrics, dimensions, where)


def call_metrics_by_customer_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Group call metrics by the customer's sentiment trend and latest complaint category."""
    dimensions = ["sentiment_trend", "last_negative_category"]
    return Tables.of(spark, data).view().query(CALL_METRICS, dimensions)


def metrics_across_grains(
    spark: SparkSession,
    data: Data,
    by: Sequence[str] = ("call_category", "sentiment_trend"),
) -> DataFrame:
    """Combine call and customer metrics in one table, counting each customer once per group."""
    return Tables.of(spark, data).view().query(ALL_METRICS, by)


def metrics_by_period(
    spark: SparkSession,
    data: Data,
    metrics: Sequence[str] = _PERIOD_METRICS,
    where: Filters | None = None,
) -> DataFrame:
    """Report call metrics, complaint rate and spend by week, month and year."""
    groupings = {grain: [grain] for grain in GRAINS}
    breakdowns = Tables.of(spark, data).view().breakdowns(metrics, groupings, where)
    period_columns = col(GROUPED_BY).alias("grain"), coalesce(*GRAINS).alias(
        "period_start"
    )
    return breakdowns.select(
        *period_columns, *breakdowns.drop(GROUPED_BY, *GRAINS).columns
    )


def metrics_by_synonym(
    spark: SparkSession,
    data: Data,
    metrics: Sequence[str] = (
        "number of calls",
        "mean sentiment",
        "complaints",
        "average spend",
    ),
    by: Sequence[str] = ("Membership Level", "mood"),
    where: Filters | None = None,
    table: str | None = "support calls",
) -> DataFrame:
    """Run a query that refers to its table, metrics and dimensions by their synonyms."""
    return Tables.of(spark, data).view().query(metrics, by, where, table)


def metrics_with_subtotals(
    spark: SparkSession,
    data: Data,
    groupings: Mapping[str, Sequence[str]] = _REGION_AND_CATEGORY,
) -> DataFrame:
    """Compute all metrics by region and category, with subtotals that count each customer once."""
    return Tables.of(spark, data).view().breakdowns(ALL_METRICS, groupings)
