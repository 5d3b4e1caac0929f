"""Customer journey analysis over time-ordered calls and purchases.

The data can be heavily skewed: one shared account may hold a third of all rows. Rows are therefore
pre-aggregated by day before any per-customer window, and individual calls are ordered with a
distributed sort.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expr,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from earshot.cluster.joins import skew_aware_join, union_all
from earshot.cluster.ordering import with_lead
from earshot.functions.periods import day_literal
from earshot.functions.scores import is_complaint
from earshot.operators.insights import CALL_ORDER
from earshot.schemas import TOTAL_TYPE


def sentiment_transitions(labelled_calls: DataFrame) -> DataFrame:
    """Count transitions from each category and sentiment to the customer's next call sentiment.

    Exact duplicates are dropped first so that a call never transitions to itself.
    """
    label_cols = ["call_category", "overall_sentiment"]
    calls = labelled_calls.dropna(
        subset=["customer_id", "call_date", "overall_sentiment"]
    )
    calls = calls.select("customer_id", *CALL_ORDER, *label_cols).distinct()
    transitions = with_lead(
        calls,
        "customer_id",
        CALL_ORDER,
        label_cols,
        "overall_sentiment",
        "to_sentiment",
    )
    from_state_window = Window.partitionBy("from_category", "from_sentiment")
    return (
        transitions.dropna(subset="to_sentiment")
        .groupBy(
            col("call_category").alias("from_category"),
            col("overall_sentiment").alias("from_sentiment"),
            "to_sentiment",
        )
        .agg(count("*").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_state_window)
        )
    )


def repeat_contacts(labelled_calls: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute the repeat contact rate by category and sentiment.

    A follow-up is a call from the same customer in the same category in the next `within_days`
    days. Same-day calls do not count.
    """
    group_cols = ["customer_id", "call_category", "call_date"]
    follow_up_window = (
        Window.partitionBy("customer_id", "call_category")
        .orderBy(unix_date("call_date"))
        .rangeBetween(1, within_days)
    )
    return (
        labelled_calls.dropna(subset=group_cols)
        .groupBy(*group_cols, "overall_sentiment")
        .agg(count("*").alias("calls"))
        .withColumn("followed", count("*").over(follow_up_window) > 0)
        .groupBy("call_category", "overall_sentiment")
        .agg(
            F.sum("calls").alias("calls"),
            expr("sum(if(followed, calls, 0)) AS followed_up_calls"),
        )
        .withColumn("repeat_rate", col("followed_up_calls") / col("calls"))
    )


def with_purchase_history(calls: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the customer's purchase count, spend and last purchase as of each call date, inclusive.

    This as-of join avoids generating call-purchase pairs: it unions purchase and call dates into
    one timeline, computes running totals, and joins them back to the calls by customer and date.
    """
    join_keys = ["customer_id", "call_date"]
    purchase_events = purchases.selectExpr(
        "customer_id",
        "purchase_date AS call_date",
        "purchase_date",
        "transaction_id",
        "amount",
    )
    timeline = (
        union_all(
            [purchase_events, calls.select(*join_keys, lit(True).alias("called"))]
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            count("purchase_date").alias("purchases"),
            F.sum("amount").alias("spend"),
            F.max("transaction_id").alias("transaction_id"),
            F.max("called").alias("called"),
        )
    )
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("call_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    purchase_day = when(col("purchases") > 0, struct("call_date", "transaction_id"))
    purchase_history = timeline.select(
        *join_keys,
        "called",
        F.sum("purchases").over(cumulative_window).alias("_purchases"),
        F.sum("spend").over(cumulative_window).alias("_spend"),
        last(purchase_day, ignorenulls=True).over(cumulative_window).alias("_last"),
    ).where("called")
    return skew_aware_join(calls, purchase_history.drop("called"), join_keys).select(
        *calls.columns,
        coalesce("_purchases", lit(0)).alias("prior_purchases"),
        col("_spend").cast(TOTAL_TYPE).alias("prior_spend"),
        col("_last.call_date").alias("last_purchase_date"),
        col("_last.transaction_id").alias("last_transaction_id"),
    )


def complaints_by_ownership(
    labelled_calls: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count complaints per product, in total and from customers who bought it by the call date.

    Owner complaints suggest a product issue; the rest more likely concern its listing or delivery.
    """
    join_keys = ["customer_id", "product_name"]
    first_purchases = purchases.groupBy(*join_keys).agg(
        F.min("purchase_date").alias("first_bought")
    )
    return (
        labelled_calls.where(is_complaint())
        .dropna(subset="product_name")
        .groupBy(*join_keys, "call_date")
        .agg(count("*").alias("complaints"))
        .join(first_purchases, join_keys, "left")
        .groupBy("product_name")
        .agg(
            F.sum("complaints").alias("complaints"),
            expr(
                "sum(if(first_bought <= call_date, complaints, 0)) AS owner_complaints"
            ),
        )
    )


def spend_around_complaints(
    rollup: DataFrame, purchases: DataFrame, as_of: date | None, days: int = 90
) -> DataFrame:
    """Compare purchases in the `days` before and after each customer's last complaint, by category.

    Complaints less than `days` before `as_of` are excluded, as their "after" period is incomplete.
    """
    complaints = rollup.where(
        col("last_negative_date") <= date_sub(day_literal(as_of), days)
    ).select("customer_id", "last_negative_date", "last_negative_category")
    daily_purchases = (
        purchases.dropna(subset=["customer_id", "purchase_date"])
        .groupBy("customer_id", "purchase_date")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("spend"))
    )

    day_offset = datediff("purchase_date", "last_negative_date")
    periods = {
        "before": day_offset.between(-days, -1),
        "after": day_offset.between(1, days),
    }
    totals = [
        coalesce(F.sum(when(in_period, col(measure))), lit(0)).alias(
            f"{measure}_{period}"
        )
        for measure in ("purchases", "spend")
        for period, in_period in periods.items()
    ]
    return (
        complaints.join(daily_purchases, "customer_id", "left")
        .groupBy("customer_id", "last_negative_category")
        .agg(*totals)
        .groupBy("last_negative_category")
        .agg(
            count("*").alias("customer_count"),
            *(
                F.sum(f"purchases_{period}").alias(f"purchases_{period}")
                for period in periods
            ),
            *(
                F.sum(f"spend_{period}").cast(TOTAL_TYPE).alias(f"spend_{period}")
                for period in periods
            ),
            expr(
                "count_if(purchases_before > 0 AND purchases_after = 0) AS stopped_buying"
            ),
        )
    )
