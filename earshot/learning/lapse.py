"""Lapse (churn) risk model, trained on caller behaviour from the previous period."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, struct, when

from earshot.cluster.storage import materialize
from earshot.functions.periods import day_literal
from earshot.functions.scores import is_complaint, sentiment_score

# A customer has lapsed if they make no purchase within this many days.
HORIZON_DAYS = 180

CALL_COLUMNS = ("customer_id", "call_date", "overall_sentiment", "call_category")

# Model features, as SQL expressions over the output of `_aggregate_customer_history`.
FEATURES = {
    "idle_time": "log1p(idle_days)",
    "missed_purchases": "log1p(idle_days * purchases / (buying_days + 30))",
    "tenure": "log1p(buying_days)",
    "frequency": "log1p(purchases)",
    "recent_frequency": "log1p(recent_purchases)",
    "spending": "log1p(greatest(spend, 0))",
    "calling": "log1p(calls)",
    "silence": "log1p(silent_days)",
    "mood": "coalesce(mean_score, 0)",
    "latest_mood": "coalesce(latest_score, 0)",
    "complaint_share": "complaints / calls",
    "cancellation_share": "cancellations / calls",
}

# Risk scores equal to this many decimal places count as ties when computing AUC.
_RISK_PLACES = 4


def snapshot(
    calls_df: DataFrame, purchases_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute point-in-time `FEATURES` for customers with both a call and a purchase by `as_of`.

    `lapsed` is true if the customer has no purchase in `purchases_df` after `as_of`. It is the
    only column that depends on later data.
    """
    features = (
        f"double({expression}) AS {name}" for name, expression in FEATURES.items()
    )
    return _aggregate_customer_history(
        calls_df, purchases_df, day_literal(as_of)
    ).selectExpr("customer_id", *features, "lapsed")


def train_lapse_model(
    calls_df: DataFrame,
    purchases_df: DataFrame,
    cutoff: date | None,
    horizon_days: int = HORIZON_DAYS,
) -> PipelineModel:
    """Fit on the snapshot `horizon_days` before `cutoff`, using no data dated after `cutoff`."""
    past_purchases_df = purchases_df.where(col("purchase_date") <= day_literal(cutoff))
    snapshot_df = snapshot(
        calls_df, past_purchases_df, cutoff and cutoff - timedelta(days=horizon_days)
    )
    train_df = snapshot_df.selectExpr(
        *FEATURES, "double(lapsed) AS label", "1D AS weight"
    )
    # Add one low-weight example per class so the model can be fit even with little history.
    prior_df = calls_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        "double(id) AS label",
        "0.001D AS weight",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(train_df.union(prior_df)))


def score_lapse_risk(
    model: PipelineModel,
    calls_df: DataFrame,
    purchases_df: DataFrame,
    cutoff: date | None,
) -> DataFrame:
    """Return each customer's predicted `lapse_risk` as of `cutoff` and actual `lapsed` outcome."""
    return model.transform(snapshot(calls_df, purchases_df, cutoff)).select(
        "customer_id",
        day_literal(cutoff).alias("cutoff_date"),
        vector_to_array("probability")[1].alias("lapse_risk"),
        "lapsed",
    )


def compute_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC `auc`, giving tied scores half credit."""
    counts_df = scored_df.groupBy(
        F.round("lapse_risk", _RISK_PLACES).alias("risk")
    ).agg(count_if("lapsed").alias("lapsed"), count_if(~col("lapsed")).alias("stayed"))
    negatives_below = F.sum("stayed").over(Window.orderBy("risk")) - col("stayed") / 2
    return counts_df.withColumn("outranked", negatives_below).selectExpr(
        "sum(lapsed) AS lapsed",
        "sum(stayed) AS stayed",
        "try_divide(sum(lapsed * outranked), double(sum(lapsed)) * sum(stayed)) AS auc",
    )


def _aggregate_customer_history(
    calls_df: DataFrame, purchases_df: DataFrame, as_of: Column
) -> DataFrame:
    call_stats_df = (
        calls_df.where(col("call_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("calls"),
            count_if(is_complaint()).alias("complaints"),
            count_if(col("call_category") == "Cancellation").alias("cancellations"),
            avg(sentiment_score()).alias("mean_score"),
            F.max(struct("call_date", sentiment_score().alias("s")))["s"].alias(
                "latest_score"
            ),
            datediff(as_of, F.max("call_date")).alias("silent_days"),
        )
    )
    age_days = datediff(as_of, "purchase_date")
    past_age_days = when(age_days >= 0, age_days)
    purchase_stats_df = purchases_df.groupBy("customer_id").agg(
        count(past_age_days).alias("purchases"),
        count_if(past_age_days < HORIZON_DAYS).alias("recent_purchases"),
        F.sum(when(age_days >= 0, col("amount"))).alias("spend"),
        F.min(past_age_days).alias("idle_days"),
        F.max(past_age_days).alias("buying_days"),
        (count_if(age_days < 0) == 0).alias("lapsed"),
    )
    return call_stats_df.join(purchase_stats_df.where("purchases > 0"), "customer_id")
