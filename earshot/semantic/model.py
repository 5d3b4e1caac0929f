"""Semantic model definitions: tables, dimensions, metrics and their synonyms."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from earshot.functions.scores import is_sentiment, rounded_ratio, sentiment_score
from earshot.schemas import SCORE_TYPE, TOTAL_TYPE

CALLS = "enriched_calls"
CUSTOMERS = "customers"
PURCHASES = "purchases"

# Time grains. Calls and purchases are bucketed by their own dates, keyed by period start date.
GRAINS = ("week", "month", "year")
TIME_DIMENSIONS = ("call_date", *GRAINS)


class VocabularyError(ValueError):
    """Raised when a name is unknown or ambiguous."""


@dataclass(frozen=True)
class Term:
    """A table, dimension or metric that a request can reference. For tables, `table` is `name`."""

    name: str
    table: str
    description: str
    synonyms: tuple[str, ...] = ()

    @property
    def spellings(self) -> set[str]:
        """The normalized name and synonyms."""
        return {normalize(alias) for alias in (self.name, *self.synonyms)}


@dataclass(frozen=True)
class Dimension(Term):
    """A column to group or filter by. `source` is the source column name, if it differs."""

    source: str | None = None


@dataclass(frozen=True, kw_only=True)
class Metric(Term):
    """The count, sum or rounded mean of the non-null values of an expression."""

    kind: Literal["count", "sum", "mean"]
    value: Callable[[], Column]
    mean_type: DecimalType = TOTAL_TYPE

    def aggregate(self, value: Column | None = None) -> Column:
        """Aggregate the metric over its source table, or over a precomputed `value` column."""
        value = self.value() if value is None else value
        return self._finish(F.sum(value), F.count(value))

    def partials(self) -> dict[str, Column]:
        """Return additive partial aggregates that `from_partials` can merge across groups."""
        value = self.value()
        return {
            f"_{self.name}_sum": F.sum(value),
            f"_{self.name}_count": F.count(value),
        }

    def from_partials(self) -> Column:
        """Compute the metric by merging the partial aggregates from `partials`."""
        count = coalesce(F.sum(f"_{self.name}_count"), lit(0))
        return self._finish(F.sum(f"_{self.name}_sum"), count)

    def _finish(self, total: Column, count: Column) -> Column:
        if self.kind == "mean":
            return rounded_ratio(total, count, self.mean_type).alias(self.name)
        return (total if self.kind == "sum" else count).alias(self.name)


def _one_if(condition: Column) -> Column:
    return when(condition, 1)


# The names and synonyms that requests may use.
TABLES = (
    Term(
        CALLS,
        CALLS,
        "Every call with its labels and its customer's profile",
        ("calls", "call transcripts", "support calls", "interactions"),
    ),
    Term(
        CUSTOMERS,
        CUSTOMERS,
        "One row of insights for each customer who has called",
        ("customer insights", "customer summary"),
    ),
    Term(PURCHASES, PURCHASES, "Every purchase of the customers who have called"),
)
DIMENSIONS = (
    Dimension(
        "call_category",
        CALLS,
        "What the call was about",
        ("category", "topic", "issue type", "complaint type"),
    ),
    Dimension(
        "overall_sentiment", CALLS, "How the caller felt", ("sentiment", "mood", "tone")
    ),
    Dimension("call_date", CALLS, "The day on which the call came in"),
    *(
        Dimension(
            grain, CALLS, f"The {grain} of the call or the purchase", (f"{grain}ly",)
        )
        for grain in GRAINS
    ),
    Dimension(
        "customer_name",
        CALLS,
        "Who called; people who share a name are merged",
        ("customer", "caller", "client"),
    ),
    Dimension("region", CALLS, "Where the caller lives", ("area", "geography")),
    Dimension(
        "loyalty_tier",
        CALLS,
        "From bronze up to platinum",
        ("tier", "membership level"),
    ),
    Dimension("transcript", CALLS, "Everything that was said"),
    Dimension("customer_id", CALLS, "Who called, one person at a time"),
    Dimension(
        "product_name", CALLS, "The catalog product that the caller named", ("product",)
    ),
    Dimension(
        "customer_name_insight",
        CUSTOMERS,
        "The name on the insights row",
        ("customer", "client name"),
        source="customer_name",
    ),
    Dimension(
        "sentiment_trend",
        CUSTOMERS,
        "Latest call against own average",
        ("trend", "direction"),
    ),
    Dimension("latest_call_category", CUSTOMERS, "What the customer last rang about"),
    Dimension(
        "latest_call_sentiment", CUSTOMERS, "How the customer felt when they last rang"
    ),
    Dimension(
        "last_negative_category",
        CUSTOMERS,
        "What the customer last complained about",
        ("last complaint topic",),
    ),
)
METRICS = (
    Metric(
        "total_calls",
        CALLS,
        "Calls that have an id",
        ("call count", "number of calls", "interactions"),
        kind="count",
        value=lambda: _one_if(col("call_id").isNotNull()),
    ),
    Metric(
        "avg_sentiment",
        CALLS,
        "Mean score from -1 to 1, each call weighing the same",
        ("average sentiment", "mean sentiment"),
        kind="mean",
        value=sentiment_score,
        mean_type=SCORE_TYPE,
    ),
    Metric(
        "negative_call_count",
        CALLS,
        "Calls labelled negative",
        ("complaints", "negative interactions"),
        kind="count",
        value=lambda: _one_if(is_sentiment("negative")),
    ),
    Metric(
        "positive_call_count",
        CALLS,
        "Calls labelled positive",
        ("positive interactions",),
        kind="count",
        value=lambda: _one_if(is_sentiment("positive")),
    ),
    Metric(
        "total_customers",
        CUSTOMERS,
        "Customers who have called",
        kind="count",
        value=lambda: _one_if(col("customer_id").isNotNull()),
    ),
    Metric(
        "avg_total_spend",
        CUSTOMERS,
        "Mean lifetime spend of the callers who have bought",
        ("average spend", "mean spend"),
        kind="mean",
        value=lambda: col("total_spend"),
    ),
    Metric(
        "avg_transactions",
        CUSTOMERS,
        "Mean purchases of the callers who have bought",
        kind="mean",
        value=lambda: col("total_transactions"),
    ),
    Metric(
        "total_negative_calls",
        CUSTOMERS,
        "All complaints ever made by these customers",
        kind="sum",
        value=lambda: col("negative_call_count"),
    ),
    Metric(
        "complaint_percent",
        CALLS,
        "Negative calls in a hundred, counting unlabelled calls too",
        ("complaint rate", "complaint share"),
        kind="mean",
        value=lambda: when(is_sentiment("negative"), 100).otherwise(0),
        mean_type=DecimalType(5, 2),
    ),
    Metric(
        "total_spend",
        PURCHASES,
        "What the callers paid, each counted once in a group; a period is that of the purchases",
        kind="sum",
        value=lambda: col("amount"),
    ),
)

# The standard metrics of each derived table.
CALL_METRICS = (
    "total_calls",
    "avg_sentiment",
    "negative_call_count",
    "positive_call_count",
)
CUSTOMER_METRICS = tuple(metric.name for metric in METRICS if metric.table == CUSTOMERS)


def normalize(name: str) -> str:
    """Lowercase a name, replace underscores with spaces and collapse whitespace."""
    return " ".join(name.replace("_", " ").lower().split())


def resolve_term(name: str, terms: Sequence[Term], table: str | None = None) -> Term:
    """Resolve a name or synonym to a term. `table` disambiguates names shared across tables."""
    matches = [term for term in terms if normalize(name) in term.spellings]
    if not matches:
        raise VocabularyError(
            f"Unknown name {name!r}; use one of {[t.name for t in terms]}."
        )
    preferred = [term for term in matches if term.table == table] or matches
    if len(preferred) > 1:
        raise VocabularyError(
            f"{name!r} could be {[t.name for t in preferred]}; name a table."
        )
    return preferred[0]


def build_aggregates(*metrics: str) -> list[Column]:
    """Return aggregate expressions for the named metrics, for use in a custom aggregation."""
    return [resolve_term(name, METRICS).aggregate() for name in metrics]
