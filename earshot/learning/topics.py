"""Unsupervised topic modeling of calls using a mixture of word distributions.

Support calls are short and usually cover one subject, so a mixture with one topic per call fits
better than LDA. The model is fitted by classification EM (Celeux and Govaert, 1992): each
iteration trains naive Bayes on the current topic assignments and uses it to reassign them.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    when,
)

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.ordering import top_k
from earshot.cluster.storage import materialize
from earshot.operators.phrases import PhraseList
from earshot.operators.terms import CONTENT_WORDS, explode_content_words

HASHED_FEATURES = 1 << 14
TERMS_PER_TOPIC = 5


def assign_topics(
    df: DataFrame,
    num_topics: int = 10,
    num_iterations: int = 3,
    num_seed_words: int = 1_000,
) -> DataFrame:
    """Assign each `call_id` row a `topic_id` and that topic's `topic_terms`.

    `df` must contain `CONTENT_WORDS`; both outputs are null for calls without content words. Each
    iteration runs on the distinct word sets, weighted by call count. A call's initial topic is
    that of its word with the highest corpus frequency if that word is in the top `num_seed_words`,
    and pseudo-random otherwise.
    """
    words = sort_array(coalesce(CONTENT_WORDS, array())).alias(CONTENT_WORDS)
    corpus = materialize(df.select("call_id", words))
    num_words = array_size(CONTENT_WORDS)
    word_sets = materialize(corpus.where(num_words > 0).groupBy(CONTENT_WORDS).count())
    if word_sets.isEmpty():
        return corpus.selectExpr(
            "call_id", "int(NULL) AS topic_id", "string(NULL) AS topic_terms"
        )

    hasher = HashingTF(
        inputCol=CONTENT_WORDS, outputCol="features", numFeatures=HASHED_FEATURES
    )
    # Normalize by word count so that every call contributes equally.
    weighted = hasher.transform(word_sets).withColumn(
        "weight", col("count") / num_words
    )
    assigned = _initialize_topics(weighted, num_topics, num_seed_words)
    nb = NaiveBayes(predictionCol="topic_id", weightCol="weight")
    for _ in range(num_iterations):
        model = nb.fit(
            assigned.selectExpr("features", "weight", "double(topic_id) AS label")
        )
        assigned = model.transform(weighted)

    calls = model.transform(hasher.transform(corpus))
    calls = calls.select(
        "call_id", when(num_words > 0, col("topic_id")).alias("topic_id")
    )
    calls_with_terms = skew_aware_join(
        calls, materialize(describe_topics(assigned)), "topic_id"
    )
    return calls_with_terms.selectExpr(
        "call_id", "int(topic_id) AS topic_id", "topic_terms"
    )


def describe_topics(word_sets: DataFrame) -> DataFrame:
    """Return each topic's top terms: words that are frequent in the topic and rare elsewhere."""
    calls = col("calls")
    scored = (
        explode_content_words(word_sets, "topic_id", "count")
        .groupBy("topic_id", "word")
        .agg(F.sum("count").alias("calls"))
        .withColumn(
            "typicality",
            calls * (calls / F.sum(calls).over(Window.partitionBy("word"))),
        )
    )
    top_terms = top_k(
        scored, [desc("typicality"), "word"], TERMS_PER_TOPIC, ["topic_id"]
    )
    terms_expr = expr("listagg(word, ', ') WITHIN GROUP (ORDER BY rank) AS topic_terms")
    return top_terms.groupBy("topic_id").agg(terms_expr)


def _initialize_topics(
    word_sets: DataFrame, num_topics: int, num_seed_words: int
) -> DataFrame:
    """Assign seed words to topics round-robin, then label each call by its top-ranked seed word."""
    words = explode_content_words(word_sets, "count")
    counts = words.groupBy("word").agg(F.sum("count").alias("calls"))
    top_words = top_k(counts, [desc("calls"), "word"], num_seed_words)
    seeds = PhraseList(top_words.selectExpr("word AS phrase", "rank"))
    best_rank = array_min(flatten(array_compact("_seeds")))["rank"]
    topic_id = pmod(coalesce(best_rank, F.hash(CONTENT_WORDS)), lit(num_topics))
    return seeds.find(word_sets, CONTENT_WORDS, "_seeds").withColumn(
        "topic_id", topic_id
    )
