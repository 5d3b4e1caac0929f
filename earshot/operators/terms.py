"""Term extraction: content words, frequent terms, complaint terms and new category cues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    transform,
    when,
)

from earshot.cluster.joins import union_all, anti_join_aggregated
from earshot.cluster.ordering import top_k
from earshot.cluster.storage import materialize
from earshot.functions import text
from earshot.functions.scores import is_complaint
from earshot.operators.labels import CALLER_WORDS, CategoryRule, with_caller_words
from earshot.operators.phrases import PhraseList

CONTENT_WORDS = "content_words"
MIN_CONTENT_LENGTH = 3


class ContentWordLabeller:
    """A labeller that adds `CONTENT_WORDS`: the distinct caller words that indicate a topic.

    Excludes short words, words containing a digit, all lexicon words and words that appear in
    product names.
    """

    def __init__(self, lexicon: DataFrame, products: DataFrame):
        product_words = products.select(explode(text.name_words(col("product_name"))))
        excluded = lexicon.select(col("word").alias("phrase")).union(product_words)
        self._excluded = PhraseList(excluded.distinct())

    def __call__(self, rows: DataFrame) -> DataFrame:
        distinct_words = array_distinct(array_compact(CONTENT_WORDS))
        return self.in_place(rows, CONTENT_WORDS).withColumn(
            CONTENT_WORDS, distinct_words
        )

    def in_place(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add `output_column`: the caller words, with non-content words replaced by null."""
        eligible = transform(
            output_column,
            lambda word: when(
                word.rlike(rf"\A\P{{N}}{{{MIN_CONTENT_LENGTH},}}\z"), word
            ),
        )
        return self._excluded.blank_out(rows, CALLER_WORDS, output_column).withColumn(
            output_column, eligible
        )


def explode_content_words(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call and content `word`, keeping the given columns."""
    # An inner explode would make Spark recompute the array in a filter for empty arrays.
    return rows.select(*columns, explode_outer(CONTENT_WORDS).alias("word")).dropna(
        subset="word"
    )


def discover_terms(
    calls: DataFrame, content_labeller: ContentWordLabeller, k: int = 50
) -> DataFrame:
    """Return the `k` content-word unigrams and bigrams that occur in the most calls.

    Terms found in more than half of all calls are too common to indicate a topic and are excluded.
    """
    tokenized = content_labeller.in_place(with_caller_words(calls), "_content")
    content_words = col("_content")
    terms = array_distinct(
        concat(array_compact(content_words), text.phrases(content_words, 2))
    )
    term_counts = (
        tokenized.select("call_id", explode(terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("calls"), F.min("call_id").alias("example_call_id"))
        .where(2 * col("calls") <= calls.agg(count("*")).scalar())
    )
    ranked = top_k(term_counts, [desc("calls"), "term"], k)
    return ranked.select("term", "rank", "calls", "example_call_id")


def terms_as_cues(terms: DataFrame) -> DataFrame:
    """Convert discovered terms to categories for `CategoryRule`: bigrams first, then by rank."""
    priority = "rank + if(contains(term, ' '), 0L, shiftleft(1L, 32))"
    return terms.selectExpr("term AS phrase", f"{priority} AS place", "term AS label")


def get_top_complaint_terms(
    labelled: DataFrame, k: int = 10, min_complaints: int = 5
) -> DataFrame:
    """Return each category's `k` content words with the highest share of negative calls."""
    categorized = labelled.dropna(subset="call_category")
    word_counts = (
        explode_content_words(categorized, "call_category", "overall_sentiment")
        .groupBy("call_category", "word")
        .agg(
            count("*").alias("calls"), count_if(is_complaint()).alias("negative_calls")
        )
        .where(col("negative_calls") >= min_complaints)
        .withColumn("negative_share", col("negative_calls") / col("calls"))
    )
    order = [desc("negative_share"), desc("negative_calls"), "word"]
    return top_k(word_counts, order, k, within=["call_category"]).select(
        "call_category", "word", "rank", "calls", "negative_calls", "negative_share"
    )


def expand_cues(
    calls: DataFrame,
    cues: DataFrame,
    content_labeller: ContentWordLabeller,
    iterations: int = 3,
    per_category: int = 5,
    min_calls: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Learn new single-word cues by iteratively reclassifying the calls.

    Each iteration adds a category's most frequent qualifying content words. A word qualifies if it
    occurs in at least `min_calls` of the category's calls, and those make up at least `min_percent`
    percent of the classified calls containing it. Calls are tokenized once; each iteration costs
    one scan and one shuffle of word counts.
    """
    corpus = materialize(
        content_labeller(with_caller_words(calls)).select(CALLER_WORDS, CONTENT_WORDS)
    )
    priorities = cues.select("label", "place").distinct()
    results = []
    for iteration in range(1, iterations + 1):
        classified = CategoryRule(cues)(corpus).dropna(subset="call_category")
        category_calls = col("category_calls")
        total_calls = col("classified_calls")
        candidates = (
            explode_content_words(classified, "call_category")
            .groupBy(col("word").alias("cue"), "call_category")
            .agg(count("*").alias("category_calls"))
            .withColumn(
                "classified_calls",
                F.sum(category_calls).over(Window.partitionBy("cue")),
            )
            .where(
                (category_calls >= min_calls)
                & (100 * category_calls >= min_percent * total_calls)
            )
        )
        new_candidates = anti_join_aggregated(
            candidates, cues.selectExpr("phrase AS cue")
        )
        top_cues = top_k(
            new_candidates,
            [category_calls.desc(), "cue"],
            per_category,
            within=["call_category"],
        )
        learned_cues = top_cues.select(
            "cue",
            "call_category",
            lit(iteration).alias("round_no"),
            category_calls,
            total_calls,
        )
        results.append(materialize(learned_cues))
        new_cues = results[-1].selectExpr("cue AS phrase", "call_category AS label")
        cues = cues.unionByName(new_cues.join(priorities, "label"))
    return union_all(results)
