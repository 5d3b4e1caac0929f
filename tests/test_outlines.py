"""Tests that compact call fingerprints differ for distinct rows. The calls are synthetic."""

import itertools

from pyspark.sql.functions import unhex
from earshot.operators.enrichment import attach_profile, fingerprint_calls
from tests.shop import call, customer
from tests.support import to_multiset, frame


def test_nulls_and_separators_do_not_cause_fingerprint_collisions(spark):
    texts = [None, "", "a", ",", "0:", "1:a", "a,1:a"]
    customer_rows = [
        customer(1, *profile) for profile in itertools.product(texts, repeat=3)
    ]
    call_rows = [
        call(7, *row)
        for row in itertools.product([1, 2, None], ["2025-01-01", None], texts)
    ]
    calls = frame(spark, call_rows, "call_transcripts")
    customers = frame(spark, customer_rows, "customers")
    enriched_df = attach_profile(calls, customers)
    fingerprints = to_multiset(fingerprint_calls(calls, customers))
    assert len(fingerprints) == enriched_df.count()
    assert fingerprints == to_multiset(fingerprint_calls(enriched_df))


def test_fingerprints_distinguish_invalid_utf8_transcripts(spark):
    # 0xFE and 0xFF are deliberately invalid UTF-8.
    invalid_utf8 = unhex("transcript").cast("string")
    calls = frame(
        spark, [call(1, 1, None, "FE"), call(1, 1, None, "FF")], "call_transcripts"
    )
    customers = frame(spark, [customer(1)], "customers")
    assert (
        len(
            to_multiset(
                fingerprint_calls(
                    calls.withColumn("transcript", invalid_utf8), customers
                )
            )
        )
        == 2
    )
