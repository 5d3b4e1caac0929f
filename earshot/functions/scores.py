"""Numeric sentiment scores, exactly rounded means and trend labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.types import DecimalType

from earshot.schemas import SCORE_TYPE


def is_sentiment(label: str) -> Column:
    """Check whether a labelled call has the given overall sentiment."""
    return col("overall_sentiment") == label


def is_complaint() -> Column:
    """Check whether a call is a complaint, meaning negative sentiment. Mixed does not count."""
    return is_sentiment("negative")


def sentiment_score(label: Column | str = "overall_sentiment") -> Column:
    """Map positive to 1, neutral and mixed to 0, negative to -1, and anything else to null."""
    label = col(label) if isinstance(label, str) else label
    return (
        when(label == "positive", 1)
        .when(label.isin("neutral", "mixed"), 0)
        .when(label == "negative", -1)
    )


def rounded_ratio(
    total: Column, count: Column, result_type: DecimalType = SCORE_TYPE
) -> Column:
    """Return `total / count` rounded half away from zero to two places, or null if `count` is 0.

    At this precision the quotient has a scale of 18, so Spark's intermediate rounding cannot
    change the result. Decimal `avg` adds only four digits of scale and risks double rounding.
    """
    quotient = try_divide(total.cast(DecimalType(22, 2)), count.cast("bigint"))
    return F.round(quotient, 2).cast(result_type)


def rounded_mean(value: Column, result_type: DecimalType = SCORE_TYPE) -> Column:
    """Aggregate the non-null values to their mean, rounded once to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value), result_type)


def trend(latest: Column, average: Column) -> Column:
    """Label the trend of the latest score against the rounded average; STABLE if either is null."""
    return (
        when(latest > average, "TRENDING UP")
        .when(latest < average, "TRENDING DOWN")
        .otherwise("STABLE")
    )
