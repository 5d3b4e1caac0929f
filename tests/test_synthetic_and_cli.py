"""Tests for synthetic data distributions and the command-line interface."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from earshot import schemas
from earshot.cli import main
from earshot.operators import quality
from earshot.operators.labels import (
    CategoryRule,
    ProductRule,
    SentimentRule,
    category_cues,
    label_calls,
)
from earshot.sources import synthetic
from earshot.sources.starter_vocabulary import starter_categories, starter_lexicon
from tests.support import to_multiset

CUSTOMER_COUNT = 4_000


@pytest.fixture(scope="module")
def invented(spark):
    customers_df = synthetic.generate_customers(spark, CUSTOMER_COUNT)
    catalog_df = synthetic.generate_catalog(spark)
    purchases_df = synthetic.generate_purchases(customers_df, catalog_df)
    return (
        customers_df,
        purchases_df,
        synthetic.generate_calls(customers_df, catalog_df),
    )


def test_customer_distributions_match_configured_weights(invented):
    customers_pdf = invented[0].toPandas()
    age_shares = customers_pdf["age_group"].value_counts(normalize=True) * 100
    assert age_shares.to_dict() == pytest.approx(synthetic.AGE_GROUP_WEIGHTS, abs=2.5)
    for name, profile in synthetic.SATISFACTION_PROFILES.items():
        tiers = customers_pdf["loyalty_tier"][customers_pdf["_satisfaction"] == name]
        assert 100 * len(tiers) / CUSTOMER_COUNT == pytest.approx(
            profile.share, abs=2.5
        )
        tier_shares = [100 * (tiers == tier).mean() for tier in schemas.LOYALTY_TIERS]
        assert tier_shares == pytest.approx(profile.tiers, abs=5)
    first_row = customers_pdf.iloc[0]
    assert (
        first_row.email
        == f"{first_row.customer_name.lower().replace(' ', '.')}1@example.com"
    )


def test_all_customers_are_active_and_higher_tiers_purchase_more(invented):
    customers_df, purchases_df, calls_df = invented
    assert quality.find_low_activity_customers(
        customers_df, purchases_df, calls_df
    ).isEmpty()
    assert quality.find_duplicate_keys(purchases_df, "transaction_id").isEmpty()
    comparison_df = quality.compare_tier_activity(customers_df, purchases_df).select(
        "above_lower_tier"
    )
    assert to_multiset(comparison_df) == to_multiset(
        [(None,), (True,), (True,), (True,)]
    )


def test_purchase_amounts_are_within_tier_range(invented):
    customers_df, purchases_df, _ = invented
    by_tier = purchases_df.join(customers_df, "customer_id").groupBy("loyalty_tier")
    for tier, min_amount, max_amount in by_tier.agg(
        F.min("amount"), F.max("amount")
    ).collect():
        low, high = synthetic.AMOUNT_RANGE_BY_TIER[tier]
        assert low <= min_amount < low + 1 and high - 1 < max_amount <= high


def test_last_call_is_negative_for_low_satisfaction_customers(invented):
    customers_df, _, calls_df = invented
    low_satisfaction_df = calls_df.join(
        customers_df.where("_satisfaction = 'low'"), "customer_id"
    )
    last_tone_df = low_satisfaction_df.groupBy("customer_id").agg(
        max_by("_tone", "call_id").alias("tone")
    )
    assert to_multiset(last_tone_df.select("tone").distinct()) == to_multiset(
        [("negative",)]
    )


def test_starter_vocabulary_recovers_ground_truth_labels(spark, invented):
    rules = [
        SentimentRule(starter_lexicon(spark)),
        CategoryRule(category_cues(starter_categories(spark))),
        ProductRule(synthetic.generate_catalog(spark)),
    ]
    labels_match = "overall_sentiment <=> _tone AND call_category <=> _topic AND product_name <=> _product"
    assert label_calls(invented[2], *rules).where(f"NOT ({labels_match})").isEmpty()


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    customers_df = synthetic.generate_customers(spark, 50)
    catalog_df = synthetic.generate_catalog(spark)
    baseline = to_multiset(synthetic.generate_calls(customers_df, catalog_df))
    assert (
        to_multiset(
            synthetic.generate_calls(
                customers_df.repartition(3), catalog_df.repartition(2)
            )
        )
        == baseline
    )
    assert (
        to_multiset(synthetic.generate_calls(customers_df, catalog_df, seed=1))
        != baseline
    )


@pytest.mark.usefixtures("spark")
def test_cli_lists_jobs_and_rejects_unknown_settings(capsys):
    main(["jobs"])
    assert "at_risk_customers" in capsys.readouterr().out
    main(["vocabulary"])
    assert "membership level" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "at_risk_customers", "--data", "unused", "--set", "k=2"])
    assert "not ['k']" in capsys.readouterr().err
