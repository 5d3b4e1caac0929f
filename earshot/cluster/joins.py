"""Skew-aware equi-joins for tables dominated by a hot key, such as a guest account."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from earshot.cluster.membership import bloom_filter_predicate, align_key_types
from earshot.cluster.sizes import fits_broadcast

# Hash slots per shuffle partition used to count keys, independent of key cardinality.
_SLOTS_PER_PARTITION = 256
# A hot slot is salted into splits of at most 1/N of an average partition.
_SALTS_PER_PARTITION = 4

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return `left_df.join(right_df, on, how)`, salting hot keys to spread them across tasks.

    If `right_df` is under the broadcast threshold, Spark broadcasts it and `left_df` is not
    shuffled. Otherwise one pass over the join keys detects hot keys, including null. Their rows
    are salted by source partition id, and matching rows in `right_df` are replicated for each
    salt. This also spreads identical rows, and the salt is deterministic across task retries.

    `keys_like` is a cheaper DataFrame with the same hot keys, scanned instead of `left_df`.
    Filter `left_df` before the join, because Spark cannot push filters below the salt column.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Join type must be one of {_JOIN_TYPES}, not {how!r}.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right_df):
        return left_df.join(right_df, join_keys, how)
    num_salts = _salt_count(left_df if keys_like is None else keys_like, join_keys)
    if num_salts is None:
        return left_df.join(right_df, join_keys, how)

    salt_col = unique_column_name("_salt", left_df, right_df)
    salted_df = left_df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_df = right_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `df` with a null-safe semi join on `keys_df`, or an anti join for "left_anti".

    Intended for wide rows. If the keys are too large to broadcast, only rows that pass
    `bloom_filter_predicate` are shuffled. `keys_df` is then read twice, so it should be cheap
    to compute.
    """
    key_col = unique_column_name("_key", df)
    lookup_df = (
        align_key_types(keys_df, df).distinct().select(struct("*").alias(key_col))
    )
    keyed_df = df.withColumn(key_col, struct(*keys_df.columns))
    if fits_broadcast(lookup_df):
        return keyed_df.join(lookup_df, key_col, how).drop(key_col)
    is_candidate = bloom_filter_predicate(df, keys_df)
    joined_df = skew_aware_join(
        keyed_df.where(is_candidate), lookup_df, key_col, how
    ).drop(key_col)
    return joined_df if how == "left_semi" else df.where(~is_candidate).union(joined_df)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def anti_join_aggregated(agg_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join an aggregated DataFrame against `keys_df` on all columns of `keys_df`.

    Uses a left join and a null filter, because Spark would push an anti join below the
    aggregation, where the data is still skewed.
    """
    flagged_keys_df = keys_df.distinct().withColumn("_listed", lit(True))
    unmatched_df = agg_df.join(flagged_keys_df, keys_df.columns, "left").where(
        "_listed IS NULL"
    )
    return unmatched_df.select(*agg_df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _salt_count(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if no key is hot.

    Fewer than `_SALTS_PER_PARTITION` slots per partition can be hot, which bounds the number of
    rows collected to the driver.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(*join_keys), lit(num_partitions * _SLOTS_PER_PARTITION))
    slot_counts_df = df.groupBy(slot.alias("slot")).count()
    row_fraction = col("count") / slot_counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(row_fraction * num_partitions * _SALTS_PER_PARTITION).alias(
        "pieces"
    )
    hot_slots = slot_counts_df.select("slot", num_salts).where("pieces > 1").collect()
    if not hot_slots:
        return None
    salts_by_slot = expr(
        f"map({', '.join(f'{row.slot}L, {row.pieces}' for row in hot_slots)})"
    )
    return coalesce(try_element_at(salts_by_slot, slot), lit(1))
