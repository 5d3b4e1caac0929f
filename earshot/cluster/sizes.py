"""Broadcast and partitioning helpers based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

from earshot.cluster.storage import materialize

# Below this much compressed text, task startup costs more than reading the data.
_MIN_BYTES_PER_TASK = 128 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are under `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= _sql_conf(rows).autoBroadcastJoinThreshold()


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a selective result with a large estimate so joins can use its actual size."""
    return rows if fits_broadcast(rows) else materialize(rows)


def bytes_per_task(rows: DataFrame) -> int:
    """Estimate the split size Spark uses when reading this DataFrame's input files."""
    conf = _sql_conf(rows)
    bytes_per_core = (
        estimated_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        conf.filesMaxPartitionBytes(), max(conf.filesOpenCostInBytes(), bytes_per_core)
    )


def repartition_small_input(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work.

    An input large enough for one split per core is returned unchanged, without a shuffle.
    `size` overrides Spark's estimate, in bytes.
    """
    size = estimated_bytes(rows) if size is None else size
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = size // max(_sql_conf(rows).filesOpenCostInBytes(), 1) + 1
    num_tasks = min(num_cores, size // _MIN_BYTES_PER_TASK)
    return rows.repartition(num_tasks) if num_tasks >= 2 * num_splits else rows


def repartition_for_expansion(
    rows: DataFrame, key_col: str, expanded_bytes: int
) -> DataFrame:
    """Repartition by `key_col` for a step that needs about `expanded_bytes` of total memory.

    By default, Spark coalesces partitions by compressed size, ignoring downstream expansion.
    The count is capped at `spark.sql.shuffle.partitions`, since the estimate may be far too high.
    """
    conf = _sql_conf(rows)
    num_partitions = expanded_bytes // conf.filesMaxPartitionBytes() + 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(max(num_partitions, num_cores), conf.numShufflePartitions()), key_col
    )


def _sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
