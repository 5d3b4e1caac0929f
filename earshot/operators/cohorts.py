"""Monthly cohort analysis of customers, grouped by signup month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    months_between,
    sequence,
    trunc,
)

from earshot.cluster.joins import union_all
from earshot.functions.periods import day_literal
from earshot.functions.scores import is_complaint
from earshot.schemas import TOTAL_TYPE


def cohort_health(
    customers: DataFrame,
    purchases: DataFrame,
    labelled_calls: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Count buyers, callers and complainers per cohort and month, through the month of `as_of`.

    A customer's cohort is the month of their earliest signup. Inactive months are zero-filled, and
    activity before the cohort month is excluded. Activity is pre-aggregated to one row per customer
    and month before the join, so high-volume shared accounts do not cause skew.
    """
    customer_cohorts = (
        customers.dropna(subset=["customer_id", "signup_date"])
        .groupBy("customer_id")
        .agg(trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    purchase_events = purchases.selectExpr(
        "customer_id", "purchase_date AS day", "true AS bought", "amount"
    )
    call_events = labelled_calls.withColumn("complained", is_complaint()).selectExpr(
        "customer_id", "call_date AS day", "true AS called", "complained"
    )
    metric_flags = {
        "buyers": "bought",
        "callers": "called",
        "complainers": "complained",
    }
    activity = (
        union_all([purchase_events, call_events])
        .groupBy("customer_id", trunc("day", "month").alias("month"))
        .agg(
            F.sum("amount").alias("spend"),
            *(F.max(flag).alias(flag) for flag in metric_flags.values())
        )
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(
            F.sum("spend").alias("spend"),
            *(count_if(metric_flags[metric]).alias(metric) for metric in metric_flags)
        )
    )
    as_of_month = trunc(day_literal(as_of), "month")
    month_offsets = sequence(
        lit(0), months_between(as_of_month, "cohort_month").cast("int")
    )
    month_spine = (
        customer_cohorts.where(col("cohort_month") <= as_of_month)
        .groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("months_since_signup", explode(month_offsets))
        .withColumn("month", add_months("cohort_month", "months_since_signup"))
    )
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .fillna(0, list(metric_flags))
        .select(
            "cohort_month",
            "months_since_signup",
            "cohort_size",
            "buyers",
            (col("buyers") / col("cohort_size")).alias("retention"),
            coalesce("spend", lit(0)).cast(TOTAL_TYPE).alias("spend"),
            "callers",
            "complainers",
        )
    )
