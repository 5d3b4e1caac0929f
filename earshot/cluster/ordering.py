"""Ranking and ordering helpers that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from earshot.cluster.storage import materialize

# Sorted data is processed in blocks of 2 ** BLOCK_BITS consecutive rows.
BLOCK_BITS = 16


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows deterministically, sorting by all columns in order, nulls last."""
    return rows.orderBy(*(col(name).asc_nulls_last() for name in rows.columns)).limit(n)


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order` columns, with nulls lowest.

    Partial aggregation means each task shuffles only one row for a hot key. The remaining
    columns break ties.
    """
    other_cols = [name for name in rows.columns if name not in (*key_cols, *order)]
    latest_df = rows.groupBy(*key_cols).agg(
        F.max(struct(*order, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*rows.columns)


def top_k(
    rows: DataFrame, order: Sequence[Column | str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a `rank` column.

    Each task keeps only its local top `k` before the shuffle.
    """
    if not within:
        rows = rows.orderBy(*order).limit(k)
    return rank_small_table(rows, order, within).where(col("rank") <= k)


def rank_small_table(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` to a table of bounded size, such as one row per category or product."""
    window = Window.partitionBy(*within).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window))


def rank_within_groups(
    rows: DataFrame, group_col: str, order: Sequence[Column | str], output: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    After one range sort, the row number is the row's offset in its block plus the group's row
    count in earlier blocks. The window processes only one summary row per block and group.
    """
    sorted_df = _sort_with_positions(rows, [group_col, *order], rows.columns)
    window = Window.partitionBy("_group").orderBy("_of_block")
    rows_before = F.sum("_rows").over(window) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(
            col(group_col).alias("_group"), col("_block").alias("_of_block")
        )
        .agg(count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(
            "_group", "_of_block", (rows_before - col("_first") + 1).alias("_shift")
        )
    )
    same_block = col(group_col).eqNullSafe(col("_group")) & (
        col("_block") == col("_of_block")
    )
    row_number = col("_position") + col("_shift")
    return sorted_df.join(offsets_df, same_block).select(
        *rows.columns, row_number.alias(output)
    )


def with_lead(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    keep_cols: Sequence[str],
    value: str,
    output: str,
) -> DataFrame:
    """Select `group_col` and `keep_cols`, adding the `value` of the group's next row as `output`.

    Equivalent to `lead`, but scales to groups of any size. The next row is usually in the same
    block. The last row of a block uses the first row of the next, if it is in the same group.
    """
    columns = list(dict.fromkeys([group_col, *keep_cols]))
    sorted_df = _sort_with_positions(
        rows, [group_col, *order], list(dict.fromkeys([*columns, value]))
    )
    row_struct = struct("_position", group_col, value)
    first_rows_df = sorted_df.groupBy("_block").agg(F.min(row_struct).alias("_opener"))
    # Look up the first row of the next block. This global window sees only one row per block.
    next_block_df = first_rows_df.select(
        "_block", lead("_opener").over(Window.orderBy("_block")).alias("_following")
    )
    next_in_block = lead(row_struct).over(
        Window.partitionBy("_block").orderBy("_position")
    )
    next_row = coalesce("_next", "_following")
    next_value = when(next_row[group_col].eqNullSafe(col(group_col)), next_row[value])
    return (
        sorted_df.withColumn("_next", next_in_block)
        .join(next_block_df, "_block")
        .select(*columns, next_value.alias(output))
    )


def _sort_with_positions(
    rows: DataFrame, order: Sequence[Column | str], keep_cols: Sequence[str]
) -> DataFrame:
    """Sort globally and materialize the rows with a monotonically increasing `_position`.

    Positions are consecutive within a `_block`. They are materialized because they depend on
    how this particular sort was partitioned.
    """
    position = monotonically_increasing_id().alias("_position")
    sorted_df = materialize(rows.orderBy(*order).select(*keep_cols, position))
    return sorted_df.withColumn("_block", shiftright("_position", BLOCK_BITS))
