"""Enrich calls with customer profiles and labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.sizes import repartition_small_input
from earshot.operators.changes import diff
from earshot.operators.labels import Labeller, label_calls
from earshot.schemas import (
    CALL_COLUMNS,
    ENRICHED_COLUMNS,
    LABEL_COLUMNS,
    PROFILE_COLUMNS,
)

_DIGEST = "unhex(sha2(transcript, 256))"


@dataclass(frozen=True)
class EnrichmentUpdate:
    """An incremental update. The new enriched table is the union of `carried` and `rebuilt`."""

    carried: DataFrame
    # Rows to replace or delete. `rebuilt` holds the current rows for their call ids, plus new calls.
    outdated: DataFrame
    rebuilt: DataFrame


def attach_profile(
    calls: DataFrame, customers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the customer's name, region and tier to each call.

    Calls with no matching customer are kept with a null profile. Duplicate customer rows fan out
    their calls: nothing is deduplicated silently, and the key check reports the duplicates.
    """
    profiles = customers.select("customer_id", *PROFILE_COLUMNS)
    joined = skew_aware_join(calls, profiles, "customer_id", keys_like=keys_like)
    return joined.select(*calls.columns, *PROFILE_COLUMNS)


def enrich(
    calls: DataFrame, customers: DataFrame, labellers: Sequence[Labeller]
) -> DataFrame:
    """Label the calls, then join the customer profiles.

    Labelling first processes each transcript once even if its customer is duplicated, and keeps
    transcripts out of the shuffle for jobs that only need the labels.
    """
    return attach_profile(label_calls(calls, *labellers), customers, keys_like=calls)


def label_calls_incrementally(
    calls: DataFrame, previous: DataFrame, labellers: Sequence[Labeller]
) -> DataFrame:
    """Label calls with sentiment and category, reusing labels from `previous` where still valid.

    Adds `text_is_new`, which is false when `previous` has a row with the same call id and
    transcript, using null-safe equality. Only new text is passed to the labellers.
    """
    join_key = struct("call_id", expr(_DIGEST).alias("digest"))
    labels = F.max(struct(*LABEL_COLUMNS)).alias("_stored")
    stored_labels = previous.groupBy(join_key.alias("_identity")).agg(labels)
    joined = skew_aware_join(
        calls.withColumn("_identity", join_key), stored_labels, "_identity"
    )
    joined = joined.withColumn("text_is_new", col("_stored").isNull())
    new_text = when(col("text_is_new"), col("transcript"))
    label_exprs = [
        f"if(text_is_new, {name}, _stored.{name}) AS {name}" for name in LABEL_COLUMNS
    ]
    labelled = label_calls(joined, *labellers, transcript=new_text)
    return labelled.selectExpr(*CALL_COLUMNS, *label_exprs, "text_is_new")


def fingerprint_calls(
    calls: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Return each row's call id and a `digest` of the other enriched columns, excluding labels.

    Accepts enriched rows, or raw calls plus `customers` to supply their profiles.
    """
    hashed = calls.withColumn(
        "_call", _hash_expressions("customer_id", "call_date", "transcript")
    )
    hashed = hashed.drop("call_date", "transcript")
    hashed = (
        hashed
        if customers is None
        else attach_profile(hashed, customers, keys_like=calls)
    )
    return hashed.select(
        "call_id", _hash_expressions("hex(_call)", *PROFILE_COLUMNS).alias("digest")
    )


def plan_enrichment_update(
    previous: DataFrame,
    calls: DataFrame,
    customers: DataFrame,
    labellers: Sequence[Labeller],
) -> EnrichmentUpdate:
    """Plan an incremental update equivalent to a full rebuild from `calls` and `customers`.

    Changes are detected by comparing fingerprints, regardless of their cause. Transcripts are
    shuffled only for changed calls, and labelled only where `text_is_new`.
    """
    changes = diff(fingerprint_calls(previous), fingerprint_calls(calls, customers))
    is_affected = bloom_filter_predicate(calls, changes.select("call_id"))
    outdated = previous.where(is_affected)
    current = calls.where(is_affected)
    labelled = label_calls_incrementally(
        repartition_small_input(current), outdated, labellers
    )
    return EnrichmentUpdate(
        previous.where(~is_affected).selectExpr(
            *ENRICHED_COLUMNS, "false AS text_is_new"
        ),
        outdated,
        attach_profile(labelled, customers, current).select(
            *ENRICHED_COLUMNS, "text_is_new"
        ),
    )


def _hash_expressions(*expressions: str) -> Column:
    """Return the values' SHA-256, truncated to 128 bits. Length prefixes keep them unambiguous."""
    values = (expr(expression).cast("string") for expression in expressions)
    length_prefixed = (
        concat_ws(":", octet_length(value).cast("string"), value) for value in values
    )
    return unhex(substring(sha2(concat_ws(",", *length_prefixed), 256), 1, 32))
