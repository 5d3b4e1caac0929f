"""Semantic layer for querying enriched calls and customer insights by metric and dimension."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, trunc, when

from earshot.cluster.joins import skew_aware_join, union_all
from earshot.cluster.sizes import estimated_bytes, repartition_for_expansion
from earshot.functions.scores import sentiment_score
from earshot.schemas import TOTAL_TYPE
from earshot.semantic.model import (
    CALLS,
    CUSTOMERS,
    DIMENSIONS,
    GRAINS,
    PURCHASES,
    TIME_DIMENSIONS,
    VocabularyError,
)
from earshot.semantic.requests import Filters, Request

GROUPED_BY = "grouped_by"

# Approximate size ratio of an in-memory aggregation buffer row to a stored call without its text.
_MEMORY_EXPANSION_FACTOR = 32

# Returns DataFrames keyed by table name, covering at least the tables and columns a request reads.
TableSource = Callable[[Request], Mapping[str, DataFrame]]


class SemanticView:
    """A view over enriched calls, customer insights and purchases, joined on `customer_id`.

    Every metric is computed at the grain of its own table. When customer metrics are grouped or
    filtered by call dimensions, a customer counts once in each group in which they have a call.
    The same applies to their spend, except that time dimensions use the purchase date.
    """

    def __init__(self, source: TableSource):
        self._source = source

    @classmethod
    def over(
        cls,
        enriched: DataFrame,
        insights: DataFrame,
        purchases: DataFrame | None = None,
    ) -> "SemanticView":
        """Create a view over existing DataFrames. The total spend metric requires `purchases`."""
        tables = {CALLS: enriched, CUSTOMERS: insights, PURCHASES: purchases}
        return cls(
            lambda _: {name: df for name, df in tables.items() if df is not None}
        )

    def query(
        self,
        metrics: Sequence[str],
        group_by: Sequence[str] = (),
        where: Filters | None = None,
        table: str | None = None,
    ) -> DataFrame:
        """Compute metrics grouped by the `group_by` dimensions. Nulls form their own group.

        Names may be synonyms. Output columns use the canonical names.
        """
        return self.breakdowns(metrics, {"all": group_by}, where, table).drop(
            GROUPED_BY
        )

    def breakdowns(
        self,
        metrics: Sequence[str],
        groupings: Mapping[str, Sequence[str]],
        where: Filters | None = None,
        table: str | None = None,
    ) -> DataFrame:
        """Compute several named groupings in one pass. `grouped_by` labels each row's grouping."""
        return self._answer(Request.by_name(metrics, groupings, where, table))

    def each_dimension(
        self,
        metrics: Sequence[str],
        dimensions: Sequence[str],
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute metrics per dimension, in long format with `dimension` and `dimension_value`."""
        request = Request.by_name(metrics, {"all": dimensions}, where)
        result = self._answer(
            replace(request, groupings={d.name: [d] for d in request.dimensions})
        )
        value = coalesce(*(col(d.name).cast("string") for d in request.dimensions))
        return result.select(
            col(GROUPED_BY).alias("dimension"),
            value.alias("dimension_value"),
            *(metric.name for metric in request.metrics),
        )

    def facts(self) -> DataFrame:
        """Return each call's `sentiment_score` and its customer's average, `avg_sentiment_fact`."""
        tables = self._source(Request.by_name(["avg_sentiment", "total_customers"]))
        score = sentiment_score().cast("decimal(2,1)").alias("sentiment_score")
        calls = tables[CALLS].select("call_id", "customer_id", "call_date", score)
        joined = with_insights(calls, tables[CUSTOMERS], ["avg_sentiment_score"])
        return joined.withColumnRenamed("avg_sentiment_score", "avg_sentiment_fact")

    def _answer(self, request: Request) -> DataFrame:
        if not request.groupings:
            raise VocabularyError("Ask for at least one grouping.")
        if len(set(map(frozenset, request.groupings.values()))) < len(
            request.groupings
        ):
            raise VocabularyError("Two groupings have the same dimensions.")
        tables = {
            name: with_dimensions(df, name)
            for name, df in self._source(request).items()
        }
        if missing := request.tables - set(tables):
            raise VocabularyError(f"This view has no table {missing.pop()}.")
        if PURCHASES not in request.tables:
            return _aggregate_calls_and_customers(request, tables)

        results = [_aggregate_purchases(request, tables)]
        if other_metrics := [
            metric for metric in request.metrics if metric.table != PURCHASES
        ]:
            results.append(
                _aggregate_calls_and_customers(
                    replace(request, metrics=other_metrics), tables
                )
            )
        # A period may have purchases and no calls, or calls and no purchases.
        agg_exprs = (
            coalesce(F.max(m.name), lit(0 if m.kind == "count" else None)).alias(m.name)
            for m in request.metrics
        )
        dim_cols = (dimension.name for dimension in request.dimensions)
        return union_all(results).groupBy(GROUPED_BY, *dim_cols).agg(*agg_exprs)


def with_insights(
    calls: DataFrame, insights: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join customer insight columns onto each call without duplicating or dropping calls."""
    joined = skew_aware_join(
        calls, insights.select("customer_id", *columns), "customer_id"
    )
    return joined.select(*calls.columns, *columns)


def with_dimensions(df: DataFrame, table: str) -> DataFrame:
    """Expose each of the table's dimensions as a column named after the dimension."""
    if table == CUSTOMERS:
        return df.withColumnsRenamed({d.source: d.name for d in DIMENSIONS if d.source})
    renamed = df.withColumnRenamed("purchase_date", "call_date")
    return renamed.withColumns({grain: trunc("call_date", grain) for grain in GRAINS})


def _aggregate_calls_and_customers(
    request: Request, tables: Mapping[str, DataFrame]
) -> DataFrame:
    if len(request.tables) > 1:
        return _aggregate_across_grains(request, tables[CALLS], tables[CUSTOMERS])
    (table,) = request.tables
    df = tables[table].where(request.condition(table))
    return _aggregate(df, request, [metric.aggregate() for metric in request.metrics])


def _aggregate_purchases(
    request: Request, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute total spend. Time dimensions apply to purchases; others select customers via calls.

    Customers are deduplicated per group before the join, so the downstream aggregation holds only
    one sum per group. If a customer can be in many groups, their purchases are pre-aggregated.
    """
    time_cols = [d.name for d in request.dimensions if d.name in TIME_DIMENSIONS]
    non_time_dims = [d for d in request.touched if d.name not in TIME_DIMENSIONS]
    group_dims = [d for d in non_time_dims if d in request.dimensions]
    members = (
        tables[CALLS]
        .where(request.condition(CALLS, [d.name for d in non_time_dims]))
        .select("customer_id", *(d.name for d in group_dims if d.table == CALLS))
        .distinct()
    )
    if customer_cols := [d.name for d in non_time_dims if d.table == CUSTOMERS]:
        customers = tables[CUSTOMERS].where(request.condition(CUSTOMERS))
        members = members.join(
            customers.select("customer_id", *customer_cols), "customer_id"
        )
    join_key = col("customer_id").alias("_customer")
    grouping = explode(lit(list(request.groupings))).alias(GROUPED_BY)
    purchases = tables[PURCHASES].where(request.condition(CALLS, TIME_DIMENSIONS))
    purchases = purchases.select(join_key, *time_cols, "amount")
    if group_dims:
        dim_cols = [d.name for d in group_dims]
        members = _nullify_ungrouped_dimensions(
            members.select(join_key, grouping, *dim_cols), request, dim_cols
        )
        spend = purchases.groupBy("_customer", *time_cols).agg(
            F.sum("amount").alias("amount")
        )
        df = spend.join(members.distinct(), "_customer")
    else:
        df = skew_aware_join(
            purchases, members.select(join_key), "_customer", "left_semi"
        )
        df = df.select("*", grouping)
    total = F.sum("amount").cast(TOTAL_TYPE).alias("total_spend")
    return _reaggregate(
        _nullify_ungrouped_dimensions(df, request, time_cols), request, [total]
    )


def _nullify_ungrouped_dimensions(
    df: DataFrame, request: Request, dim_cols: Sequence[str]
) -> DataFrame:
    """Set each of `dim_cols` to null in rows whose grouping does not include it."""
    for name in dim_cols:
        labels = [
            label
            for label, dims in request.groupings.items()
            if name in (d.name for d in dims)
        ]
        df = df.withColumn(name, when(col(GROUPED_BY).isin(labels), col(name)))
    return df


def _aggregate_across_grains(
    request: Request, calls: DataFrame, insights: DataFrame
) -> DataFrame:
    """Compute metrics, pre-aggregating calls per customer and group to avoid join fan-out."""
    partial_aggs = {}
    customer_exprs = {}
    final_aggs = []
    for metric in request.metrics:
        if metric.table == CALLS:
            partial_aggs.update(metric.partials())
            final_aggs.append(metric.from_partials())
        else:
            customer_exprs[f"_{metric.name}"] = metric.value()
            final_aggs.append(metric.aggregate(col(f"_{metric.name}")))

    call_totals = (
        calls.where(request.condition(CALLS))
        .groupBy(
            "customer_id", *(d.name for d in request.dimensions if d.table == CALLS)
        )
        .agg(count("*"), *(expr.alias(name) for name, expr in partial_aggs.items()))
    )
    customers = insights.select(
        "customer_id",
        *(d.name for d in request.touched if d.table == CUSTOMERS),
        *(expr.alias(name) for name, expr in customer_exprs.items()),
    )
    # Transcript is the only dimension that leaves a hot customer key with an unbounded row count.
    if any(d.name == "transcript" for d in request.dimensions):
        df = skew_aware_join(call_totals, customers, "customer_id", keys_like=calls)
    else:
        if len(request.groupings) > 1 and customer_exprs:
            expanded_bytes = (
                estimated_bytes(calls)
                * _MEMORY_EXPANSION_FACTOR
                * len(request.groupings)
            )
            call_totals = repartition_for_expansion(
                call_totals, "customer_id", expanded_bytes
            )
        df = call_totals.join(customers, "customer_id", "left")
    df = df.where(request.condition(CUSTOMERS))
    if len(request.groupings) == 1 or not customer_exprs:
        return _aggregate(df, request, final_aggs)

    # Coarser groupings have several rows per customer, so roll up to one per customer and group.
    merge_aggs = [F.sum(name).alias(name) for name in partial_aggs]
    merge_aggs += [F.max(name).alias(name) for name in customer_exprs]
    df = df.withColumn("_customer", col("customer_id"))
    per_customer = _aggregate(df, request, merge_aggs, within=["_customer"])
    return _reaggregate(per_customer, request, final_aggs)


def _reaggregate(
    df: DataFrame, request: Request, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Roll up to the requested dimensions, dropping any `within` keys used by `_aggregate`."""
    # A null placeholder row ensures a grand total is returned even when there are no calls.
    placeholders = (
        df.sparkSession.range(1, numPartitions=1).select(lit(label).alias(GROUPED_BY))
        for label, dims in request.groupings.items()
        if not dims
    )
    dim_cols = [d.name for d in request.dimensions]
    return union_all([df, *placeholders]).groupBy(GROUPED_BY, *dim_cols).agg(*agg_exprs)


def _aggregate(
    df: DataFrame,
    request: Request,
    agg_exprs: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each grouping set plus `within`, with `grouped_by` as the first column."""
    columns = [d.name for d in request.dimensions]
    grouping_sets = {
        label: [d.name for d in dims] for label, dims in request.groupings.items()
    }
    if len(grouping_sets) == 1:
        grouped = df.groupBy(*within, *columns).agg(*agg_exprs)
        return grouped.select(lit(next(iter(grouping_sets))).alias(GROUPED_BY), "*")

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    labels = {grouping_id(keys): label for label, keys in grouping_sets.items()}
    label = coalesce(
        *(when(F.grouping_id() == gid, name) for gid, name in labels.items())
    )
    grouped = df.groupingSets(
        [[*within, *keys] for keys in grouping_sets.values()], *within, *columns
    )
    return grouped.agg(label.alias(GROUPED_BY), *agg_exprs).selectExpr(
        GROUPED_BY, f"* EXCEPT ({GROUPED_BY})"
    )
