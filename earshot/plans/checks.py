"""Data quality check jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.cluster.storage import materialize
from earshot.operators import quality
from earshot.operators.enrichment import attach_profile
from earshot.operators.replies import TASK_COLUMNS, deduplicate_replies
from earshot.plans.tables import Data, Tables
from earshot.schemas import FEED_KEYS, LOYALTY_TIERS, REGIONS, SENTIMENTS
from earshot.sources.warehouse import Target, Warehouse


def check_row_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows of each raw table."""
    tables = Tables.of(spark, data)
    return quality.row_counts({name: tables[name] for name in FEED_KEYS})


def check_not_null(spark: SparkSession, data: Data, target: Target = None) -> DataFrame:
    """Count the nulls in every raw column, and write rows with a null key to `audit` tables."""
    tables = Tables.of(spark, data)
    warehouse = Warehouse.at(spark, target)
    null_profiles = {}
    for name, key in FEED_KEYS.items():
        df = tables[name]
        warehouse.replace(f"audit.{name}_without_key", quality.null_rows(df, key))
        null_profiles[name] = quality.profile_nulls(df, key)
    return quality.union_named_tables(null_profiles, "table_name")


def check_accepted_values(spark: SparkSession, data: Data) -> DataFrame:
    """Find external model labels, loyalty tiers and regions that are not accepted values."""
    tables = Tables.of(spark, data)
    replies = deduplicate_replies(tables["model_replies"])
    accepted_by_task = {
        "classify": tables["call_categories"].select("category"),
        "sentiment": SENTIMENTS,
    }
    violations = {
        TASK_COLUMNS[task]: quality.find_unaccepted_values(
            replies.where(col("task") == task), "label", accepted
        )
        for task, accepted in accepted_by_task.items()
    }
    for column, accepted in {"loyalty_tier": LOYALTY_TIERS, "region": REGIONS}.items():
        violations[column] = quality.find_unaccepted_values(
            tables.customers, column, accepted
        )
    return quality.union_named_tables(violations, "checked_field")


def check_unique_key(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate keys in raw and enriched tables, separating exact copies from conflicts."""
    tables = Tables.of(spark, data)
    summaries = {
        n: quality.profile_duplicate_keys(tables[n], FEED_KEYS[n])
        for n in ("customers", "purchases")
    }
    # Duplicate ids in the raw calls carry over to the enriched calls, so one check covers both.
    duplicate_keys = quality.find_duplicate_keys(
        attach_profile(tables.calls, tables.customers), "call_id"
    )
    candidate_calls = materialize(quality.filter_by_keys(tables.calls, duplicate_keys))
    # Labels are derived from the transcript, so they cannot make two enriched rows differ.
    enriched = attach_profile(candidate_calls, tables.customers)
    summaries["call_transcripts"] = quality.summarize_duplicates(
        candidate_calls, "call_id"
    )
    summaries["enriched_calls"] = quality.summarize_duplicates(enriched, "call_id")
    return quality.union_named_tables(summaries, "table_name")


def check_relationship(spark: SparkSession, data: Data) -> DataFrame:
    """Check referential integrity: find customer ids in calls and purchases with no customer."""
    tables = Tables.of(spark, data)
    date_columns = {"call_transcripts": "call_date", "purchases": "purchase_date"}
    orphan_keys = {
        name: quality.find_orphan_keys(
            tables[name], tables.customers, "customer_id", date_column
        )
        for name, date_column in date_columns.items()
    }
    return quality.union_named_tables(orphan_keys, "table_name")


def check_min_activity(
    spark: SparkSession, data: Data, min_purchases: int = 10, min_calls: int = 2
) -> DataFrame:
    """Find the customers with too few purchases or too few calls."""
    tables = Tables.of(spark, data)
    return quality.find_low_activity_customers(
        tables.customers, tables.purchases, tables.calls, min_purchases, min_calls
    )


def check_tier_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether each loyalty tier has more purchases per customer than the tier below."""
    tables = Tables.of(spark, data)
    return quality.compare_tier_activity(tables.customers, tables.purchases)


def check_catalog_match(spark: SparkSession, data: Data) -> DataFrame:
    """Find purchases whose product is missing from the catalog or listed under another category."""
    tables = Tables.of(spark, data)
    return quality.find_catalog_mismatches(tables.purchases, tables.products)
