"""Sketch-based approximate aggregations whose shuffle size is independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
)

from earshot.cluster.joins import skew_aware_join
from earshot.functions import text
from earshot.functions.scores import is_complaint
from earshot.operators.labels import CALLER_WORDS

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are pre-merged into this many groups so no single task merges them all.
MERGE_GROUPS = 256


def distinct_callers(labelled_calls: DataFrame) -> DataFrame:
    """Estimate distinct `callers` and `complainers` by category, per month and overall ('all').

    The overall estimate merges the monthly sketches, so the calls are scanned only once.
    """
    complainer_id = when(is_complaint(), col("customer_id"))
    monthly_sketches = (
        labelled_calls.dropna(subset=["customer_id", "call_date", "call_category"])
        .groupBy("call_category", trunc("call_date", "month").alias("month"))
        .agg(
            hll_sketch_agg("customer_id", HLL_BITS).alias("callers"),
            hll_sketch_agg(complainer_id, HLL_BITS).alias("complainers"),
        )
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("call_category", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("callers")).alias("callers"),
            hll_sketch_estimate(hll_union_agg("complainers")).alias("complainers"),
        )
    )


def spend_quantiles(
    purchases: DataFrame,
    customers: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate purchase amount quantiles, grouped by the given customer columns.

    `customers` must have one row per customer.
    """
    amounts = purchases.select("customer_id", "amount").dropna()
    estimates = percentile_approx("amount", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        skew_aware_join(
            amounts,
            customers.select("customer_id", *group_cols),
            "customer_id",
            "inner",
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("purchase_count"), estimates.alias("_at"))
        .select(
            *group_cols,
            "purchase_count",
            *(col("_at")[i].alias(q) for i, q in enumerate(quantiles)),
        )
    )


def frequent_phrases(
    df: DataFrame, length: int = 3, min_share: float = 0.001
) -> DataFrame:
    """Find n-grams in `CALLER_WORDS` with a relative frequency of at least `min_share`.

    Runs in one pass using a frequent-items sketch (Anderson et al., IMC 2017). The sketch never
    undercounts, and at this size it overcounts by less than a quarter of `min_share`. Every phrase
    that meets the threshold is therefore returned, and none below three quarters of it.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        df.select(explode(text.phrases(col(CALLER_WORDS), length)).alias("phrase"))
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
    )
    return (
        sketches.groupBy(lit("all").alias("scope"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(col("count") / col("total") >= min_share)
        .selectExpr("item AS phrase", "count AS occurrences")
    )
