"""Data quality checks. A check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, when

from earshot.cluster.joins import skew_aware_join, union_all, anti_join_aggregated
from earshot.cluster.sizes import materialize_for_size_stats
from earshot.functions.scores import rounded_ratio
from earshot.schemas import LOYALTY_TIERS, TOTAL_TYPE


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the tables, prepending a column that holds each table's name."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_named_tables(counts, "table_name")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.where(col(column).isNull())


def profile_nulls(df: DataFrame, key: str) -> DataFrame:
    """Count nulls in every column in a single pass. Only nulls in `key` fail the check."""
    non_null_counts = (count(name).alias(name) for name in df.columns)
    counts = df.agg(count("*").alias("total_rows"), *non_null_counts)
    is_key = col("column_name") == key
    null_count = col("total_rows") - col("filled")
    return counts.unpivot("total_rows", df.columns, "column_name", "filled").select(
        "column_name",
        "total_rows",
        null_count.alias("null_rows"),
        is_key.alias("is_key"),
        (~is_key | (null_count == 0)).alias("passed"),
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: DataFrame | Sequence
) -> DataFrame:
    """Return each `bad_value` that is not in `accepted`, with its number of `occurrences`.

    `accepted` is a list or a single-column DataFrame. Matching is exact and nulls are ignored.
    """
    value_counts = (
        df.dropna(subset=column)
        .groupBy(col(column).alias("bad_value"))
        .agg(count("*").alias("occurrences"))
    )
    if isinstance(accepted, DataFrame):
        return anti_join_aggregated(value_counts, accepted.toDF("bad_value"))
    return value_counts.where(~col("bad_value").isin(list(accepted)))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that appear more than once. Only the key column is read."""
    return df.dropna(subset=key).groupBy(key).count().where("count > 1").select(key)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to a single-column table of keys. If `keys` is small, `df` is not shuffled."""
    return skew_aware_join(
        df, materialize_for_size_stats(keys), keys.columns, "left_semi"
    )


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` and number of `distinct_rows` for each duplicated `key_value`.

    This shuffles entire rows, so reduce the input with `filter_by_keys` first.
    """
    return (
        df.dropna(subset=key)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Run `summarize_duplicates` on a full table, shuffling only the rows with duplicate keys."""
    return summarize_duplicates(filter_by_keys(df, find_duplicate_keys(df, key)), key)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return each non-null key that has no parent row, with its row count and date range."""
    key_stats = (
        child_df.dropna(subset=key)
        .groupBy(key)
        .agg(
            count("*").alias("orphan_rows"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
    )
    return anti_join_aggregated(key_stats, parent_df.select(key))


def find_low_activity_customers(
    customers: DataFrame,
    purchases: DataFrame,
    calls: DataFrame,
    min_purchases: int = 10,
    min_calls: int = 2,
) -> DataFrame:
    """Return customers below `min_purchases` or `min_calls`. Missing activity counts as 0."""
    customer_ids = customers.select("customer_id").dropna().distinct()
    activity = _with_count(
        _with_count(customer_ids, purchases, "purchase_count"), calls, "call_count"
    )
    flags = {
        "too_few_purchases": col("purchase_count") < min_purchases,
        "too_few_calls": col("call_count") < min_calls,
    }
    return activity.withColumns(flags).where("too_few_purchases OR too_few_calls")


def compare_tier_activity(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each loyalty tier's purchases per customer and whether it exceeds the next lower tier."""
    valid_customers = customers.dropna(subset="customer_id")
    customer_tiers = valid_customers.select("customer_id", "loyalty_tier").distinct()
    tier_totals = (
        _with_count(customer_tiers, purchases, "purchase_count")
        .groupBy("loyalty_tier")
        .agg(
            count("*").alias("customer_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
    )
    avg_purchases = rounded_ratio(
        col("purchase_count"), col("customer_count"), TOTAL_TYPE
    )
    tier_rank = array_position(lit(list(LOYALTY_TIERS)), col("loyalty_tier"))
    # Known tiers share one window partition; each unrecognized value gets its own.
    partition_key = when(tier_rank > 0, LOYALTY_TIERS[0]).otherwise(col("loyalty_tier"))
    lower_tier_window = (
        Window.partitionBy(partition_key).orderBy(tier_rank).rangeBetween(-1, -1)
    )
    exceeds_lower_tier = col("avg_purchases") > F.max("avg_purchases").over(
        lower_tier_window
    )
    return tier_totals.withColumn("avg_purchases", avg_purchases).withColumn(
        "above_lower_tier", when(tier_rank > 1, exceeds_lower_tier)
    )


def find_catalog_mismatches(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product and category pairs in `purchases` with no exact match in the catalog."""
    sales = (
        purchases.dropna(subset="product_name")
        .groupBy("product_name", "product_category")
        .agg(count("*").alias("purchase_count"), F.sum("amount").alias("total_amount"))
    )
    catalog = products.selectExpr(
        "product_name", "product_category AS catalog_category"
    )
    return (
        sales.join(catalog, "product_name", "left")
        .where("catalog_category IS NULL OR NOT product_category <=> catalog_category")
        .selectExpr(
            "product_name",
            "product_category",
            "if(catalog_category IS NULL, 'unknown_product', 'wrong_category') AS problem",
            "catalog_category",
            "purchase_count",
            "total_amount",
        )
    )


def build_failure_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the violations of each named check into one report row.

    Each violation row counts as one failure, unless a `failures` column provides the count.
    """

    def count_failures(violations: DataFrame) -> DataFrame:
        weight = "failures" if "failures" in violations.columns else "1"
        return violations.selectExpr(f"coalesce(sum({weight}), 0) AS failures")

    totals = union_named_tables(
        {name: count_failures(df) for name, df in checks.items()}, "test_name"
    )
    return totals.withColumn("passed", col("failures") == 0)


def _with_count(
    customers: DataFrame, events: DataFrame, output_column: str
) -> DataFrame:
    counts = events.groupBy("customer_id").agg(count("*").alias(output_column))
    return customers.join(counts, "customer_id", "left").fillna(0, output_column)
