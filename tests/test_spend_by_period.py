"""Spend aggregates correctly and efficiently across multiple groupings. The shop data is fictional."""

from datetime import timedelta

import pytest

from earshot.cluster.sizes import repartition_for_expansion
from earshot.plans import metrics
from earshot.plans.tables import Tables
from earshot.semantic.model import VocabularyError
from tests.shop import CALLS, CUSTOMERS, PURCHASES, call, make_purchase, shop
from tests.support import to_multiset, day, collect_operator_metric, setting


@pytest.mark.usefixtures("no_broadcast")
def test_spend_by_period_avoids_aggregating_per_customer_and_period(spark, tmp_path):
    mondays = [str(day("2024-01-01") + timedelta(weeks=week)) for week in range(40)]
    calls = [call(i, i, mondays[0], "great") for i in range(50)]
    purchases = [
        make_purchase(customer_id, monday, 1)
        for customer_id in range(60)
        for monday in mondays
    ]
    result_df = metrics.metrics_by_period(
        spark, shop(tmp_path, calls, CUSTOMERS, purchases)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_periods = 40 + 9 + 1
    assert (
        max(collect_operator_metric(result_df, "HashAggregate", "numOutputRows"))
        <= num_partitions * num_periods
    )
    assert to_multiset(result_df.groupBy("grain").sum("total_spend")) == to_multiset(
        [("week", 2_000), ("month", 2_000), ("year", 2_000)]
    )


def test_spend_is_not_double_counted_in_rollups(spark, tmp_path):
    view = Tables(spark, shop(tmp_path, CALLS, CUSTOMERS, PURCHASES)).view()
    result_df = view.breakdowns(
        ["total_spend"], {"topic": ["topic"], "year": ["year"], "all": []}
    )
    assert to_multiset(
        result_df.select("grouped_by", "call_category", "year", "total_spend")
    ) == to_multiset(
        [
            ("topic", "Billing", None, 960),
            ("topic", "Shipping", None, 45),
            ("topic", None, None, -5),
            ("year", None, day("2023-01-01"), 900),
            ("year", None, day("2024-01-01"), 60),
            ("year", None, day("2025-01-01"), -7),
            ("year", None, None, 2),
            ("all", None, None, 955),
        ]
    )
    assert to_multiset(view.query(["total_spend"], ["customer_id"])) == to_multiset(
        [(1, 910), (2, 50), (3, -5)]
    )
    with pytest.raises(VocabularyError, match="same dimensions"):
        view.breakdowns(["total_spend"], {"one": ["year"], "other": ["yearly"]})


def test_partition_count_scales_with_estimated_memory(spark):
    cores = spark.sparkContext.defaultParallelism
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)),
    ):
        repartitioned_dfs = (
            repartition_for_expansion(spark.range(9), "id", n)
            for n in (0, 2_000 * cores, 10**30)
        )
        assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [
            cores,
            2 * cores + 1,
            4 * cores,
        ]
