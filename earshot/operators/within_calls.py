"""Sentiment within a call: per sentence, and from the caller's first line to their last."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    split,
    when,
)

from earshot.functions import text
from earshot.functions.scores import is_sentiment, rounded_mean, sentiment_score
from earshot.operators.labels import CALLER_WORDS, Labeller, label_calls


def compute_topic_sentiment(
    calls: DataFrame, category_labeller: Labeller, sentiment_labeller: Labeller
) -> DataFrame:
    """Label each caller sentence and aggregate sentiment by category.

    A call that is positive about delivery and negative about billing counts toward each topic with
    the matching polarity, whereas call-level labels would give it one topic and mixed sentiment.
    """
    sentence = explode(text.sentences(text.caller_text(col("transcript"))))
    sentences = calls.select(sentence.alias("sentence"))
    sentences = sentences.withColumn(CALLER_WORDS, text.words(col("sentence")))
    return (
        sentiment_labeller(category_labeller(sentences).dropna(subset="call_category"))
        .groupBy("call_category")
        .agg(
            count("*").alias("sentences"),
            count_if(is_sentiment("negative")).alias("negative_sentences"),
            count_if(is_sentiment("positive")).alias("positive_sentences"),
            rounded_mean(sentiment_score()).alias("avg_sentiment"),
        )
    )


def compute_sentiment_shifts(
    calls: DataFrame, category_labeller: Labeller, sentiment_labeller: Labeller
) -> DataFrame:
    """Count sentiment transitions from the caller's first line to their last, by category.

    Only calls with at least two caller lines are included. `share` is the row's fraction of the
    calls with the same category and opening sentiment.
    """
    caller_lines = split(text.caller_text(col("transcript")), "\n")
    lines_with_words = F.filter(
        caller_lines, lambda line: line.rlike(text.WORD_CHARACTER)
    )
    call_lines = label_calls(calls, category_labeller).select(
        "call_category", lines_with_words.alias("lines")
    )

    def with_line_sentiment(
        df: DataFrame, line: Column, output_column: str
    ) -> DataFrame:
        labelled = sentiment_labeller(df.withColumn(CALLER_WORDS, text.words(line)))
        return labelled.select(
            *df.columns, col("overall_sentiment").alias(output_column)
        )

    closing_line = when(array_size("lines") > 1, element_at("lines", -1))
    call_lines = with_line_sentiment(call_lines, get("lines", 0), "opening_sentiment")
    call_lines = with_line_sentiment(call_lines, closing_line, "closing_sentiment")
    opening_window = Window.partitionBy("call_category", "opening_sentiment")
    return (
        call_lines.dropna(subset="closing_sentiment")
        .groupBy("call_category", "opening_sentiment", "closing_sentiment")
        .agg(count("*").alias("calls"))
        .withColumn("share", col("calls") / F.sum("calls").over(opening_window))
    )
