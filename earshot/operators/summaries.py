"""Call summarization: extractive digests, and structured briefs for generating summary text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    desc,
    expr,
    format_string,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    trunc,
    when,
)

from earshot.cluster.evaluation import compute_once
from earshot.cluster.joins import skew_aware_join
from earshot.cluster.ordering import top_k
from earshot.cluster.storage import materialize
from earshot.functions import text
from earshot.functions.scores import is_sentiment
from earshot.operators.labels import CALLER_WORDS
from earshot.operators.terms import (
    CONTENT_WORDS,
    ContentWordLabeller,
    explode_content_words,
)
from earshot.schemas import SENTIMENTS

# Sentences with fewer distinct content words are not informative enough to represent a group.
MIN_SENTENCE_WORDS = 3


def typical_sentences(
    labelled: DataFrame,
    by: Sequence[str],
    content_labeller: ContentWordLabeller,
    n: int = 3,
) -> DataFrame:
    """Return each group's `n` most typical caller sentences, verbatim, with `rank` and `score`.

    `content_labeller` must already have been applied to `labelled`. A word's weight is the number
    of calls in the group that contain it, and a sentence's score is the mean weight of its distinct
    content words (based on Nenkova and Vanderwende, "The Impact of Frequency on Summarization",
    2005). Sentences with the same content words are deduplicated.
    """

    def tag_items(items: Column | str, is_word: bool) -> Column:
        tag = lit(is_word).alias("is_word")
        return transform(items, lambda item: struct(tag, item.alias("piece")))

    # Count words and deduplicate sentences in a single pass over the calls.
    caller_sentences = text.sentences(text.caller_text(col("transcript")))
    tagged = inline(
        concat(tag_items(CONTENT_WORDS, True), tag_items(caller_sentences, False))
    )
    counts = materialize(
        labelled.select(*by, tagged).groupBy(*by, "is_word", "piece").count()
    )
    weights = counts.where("is_word").selectExpr(
        *by, "piece AS word", "count AS weight"
    )

    sentences = counts.where("NOT is_word").withColumn(
        CALLER_WORDS, text.words(col("piece"))
    )
    candidates = (
        compute_once(
            content_labeller(sentences), _subject=f"sort_array({CONTENT_WORDS})"
        )
        .where(array_size("_subject") >= MIN_SENTENCE_WORDS)
        .groupBy(*by, col("_subject").alias(CONTENT_WORDS))
        .agg(F.min("piece").alias("sentence"))
    )
    scored = (
        skew_aware_join(
            explode_content_words(candidates, *by, "sentence"),
            weights,
            [*by, "word"],
            "inner",
        )
        .groupBy(*by, "sentence")
        .agg((F.sum("weight") / count("*")).alias("score"))
    )
    top_sentences = top_k(scored, [desc("score"), "sentence"], n, within=by)
    return top_sentences.select(*by, "rank", "sentence", "score")


def build_digests(
    labelled: DataFrame,
    by: Sequence[str],
    content_labeller: ContentWordLabeller,
    n: int = 3,
) -> DataFrame:
    """Concatenate each group's typical sentences into a `digest`, one per line in rank order."""
    digest = expr("listagg(sentence, chr(10)) WITHIN GROUP (ORDER BY rank) AS digest")
    return typical_sentences(labelled, by, content_labeller, n).groupBy(*by).agg(digest)


def build_monthly_briefs(
    labelled: DataFrame, content_labeller: ContentWordLabeller, n: int = 3
) -> DataFrame:
    """Build a `brief` struct of summary inputs for each category and month.

    All calls contribute to the counts and sentence selection, but each brief stays small enough
    for a single language model request.
    """
    by = ["call_category", "month_start"]
    month = trunc("call_date", "month").alias("month_start")
    columns = ["call_category", month, "overall_sentiment", "transcript", CONTENT_WORDS]
    calls = materialize(labelled.select(*columns).dropna(subset=by))
    counts = calls.groupBy(*by).agg(
        count("*").alias("calls"),
        *(count_if(is_sentiment(label)).alias(label) for label in SENTIMENTS),
    )
    brief = struct(
        col("call_category").alias("category"),
        date_format("month_start", "MMMM yyyy").alias("month"),
        "calls",
        *SENTIMENTS,
        coalesce(split("digest", "\n"), array()).alias("typical_sentences"),
    )
    joined = counts.join(build_digests(calls, by, content_labeller, n), by, "left")
    return joined.select(*by, "calls", brief.alias("brief"))


def summarize_with_template(briefs: DataFrame) -> DataFrame:
    """Replace each `brief` with a templated `summary`, for use without a language model."""
    brief = col("brief")
    fields = ["month", "category", "calls", "negative", "positive", "neutral", "mixed"]
    counts_text = format_string(
        "In %s, %s drew %d call(s): %d negative, %d positive, %d neutral and %d mixed.",
        *(brief[field] for field in fields),
    )
    sentences = brief["typical_sentences"]
    quotes_text = format_string(
        "Callers typically said: “%s”", array_join(sentences, "” “")
    )
    summary = concat_ws(" ", counts_text, when(size(sentences) > 0, quotes_text))
    return briefs.withColumn("summary", summary).drop("brief")
