"""Joins, ranks and lead values stay correct and evenly partitioned under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lead, row_number, spark_partition_id

from earshot.cluster import ordering
from earshot.cluster.joins import skew_aware_join
from tests.support import to_multiset, frame, setting


@pytest.fixture
def many_blocks(spark, monkeypatch):
    """Force even a small sort to span several partitions and many blocks."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    random_choice = random.Random(3).choice
    rows = [
        (random_choice(["hot"] * 9 + [None, "a", "b", "c"]), n, random_choice("xyz"))
        for n in range(300)
    ]
    return frame(
        spark, [*rows, ("alone", None, "x")], "owner string, step int, mood string"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    left_df = lopsided.repartition(5)
    right_df = frame(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "owner string, value int"
    )
    assert to_multiset(skew_aware_join(left_df, right_df, "owner", how)) == to_multiset(
        left_df.join(right_df, "owner", how)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, hot_key):
    left_df = spark.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(60_000).selectExpr("id AS key", "id AS value")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        partition_counts_df = (
            skew_aware_join(left_df, right_df, "key")
            .groupBy(spark_partition_id())
            .count()
        )
        counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 60_000
    assert max(counts) < 6_000


@pytest.mark.usefixtures("no_broadcast", "many_blocks")
def test_salted_join_recovers_from_lost_shuffle_output(spark, lopsided):
    right_df = frame(spark, [("hot", 1), ("a", 2)], "owner string, value int")
    row_iterator = skew_aware_join(
        lopsided.repartition(5), right_df, "owner"
    ).toLocalIterator()
    first_row = next(row_iterator)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset([first_row, *row_iterator]) == to_multiset(
        lopsided.join(right_df, "owner", "left")
    )


@pytest.mark.usefixtures("many_blocks")
def test_rank_across_blocks_matches_window_row_number(lopsided):
    order_by = [desc("mood"), "step"]
    window_rank = row_number().over(Window.partitionBy("owner").orderBy(*order_by))
    ranked_df = ordering.rank_within_groups(lopsided, "owner", order_by, "place")
    assert to_multiset(ranked_df) == to_multiset(
        lopsided.withColumn("place", window_rank)
    )


@pytest.mark.usefixtures("many_blocks")
def test_lead_across_blocks_matches_window_lead(lopsided):
    window_lead = lead("mood").over(Window.partitionBy("owner").orderBy("step"))
    lead_df = ordering.with_lead(lopsided, "owner", ["step"], ["step"], "mood", "next")
    assert to_multiset(lead_df) == to_multiset(
        lopsided.select("owner", "step", window_lead)
    )


def test_preview_is_independent_of_partitioning(lopsided):
    preview_rows = ordering.preview(lopsided).collect()
    assert preview_rows == ordering.preview(lopsided.repartition(7)).collect()
    assert [row.owner for row in preview_rows] == ["a"] * 5
