"""Jobs that extract labels, terms and summaries from call transcripts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from earshot.functions.text import turns
from earshot.operators import summaries, terms, user_models
from earshot.operators.agreement import among_calls, confusion
from earshot.operators.fuzzy import FuzzyProductRule
from earshot.operators.labels import CategoryRule, category_cues, label_calls
from earshot.operators.replies import deduplicate_replies
from earshot.plans.tables import Data, Tables
from earshot.sources.warehouse import Target, Warehouse

MODEL_SCORES = "analytics.model_scores"
CALL_SUMMARIES = "analytics.call_summaries"


def transcript_turns(spark: SparkSession, data: Data) -> DataFrame:
    """Split each transcript into numbered turns with their speaker."""
    exploded_turns = posexplode(turns(col("transcript"))).alias("index", "turn")
    turns_df = Tables.of(spark, data).transcripts.select("call_id", exploded_turns)
    return turns_df.selectExpr(
        "call_id", "index + 1 AS turn_no", "turn.speaker", "turn.utterance"
    )


def text_sentiment_label(spark: SparkSession, data: Data) -> DataFrame:
    """Label each call positive, negative, neutral or mixed based on the caller's utterances."""
    tables = Tables.of(spark, data)
    labelled_df = tables.labelled(tables.sentiment)
    return labelled_df.select(
        "call_id", "positive_cues", "negative_cues", "overall_sentiment"
    )


def text_sentiment_numeric(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each call's sentiment polarity (-1 to 1) from its positive and negative cues."""
    tables = Tables.of(spark, data)
    return tables.labelled(tables.sentiment).select("call_id", "sentiment_polarity")


def text_classify(
    spark: SparkSession, data: Data, labels: Sequence[str] | None = None
) -> DataFrame:
    """Assign each call its top two categories from an ordered list of candidates."""
    tables = Tables.of(spark, data)
    labelled_df = tables.labelled(
        CategoryRule(category_cues(tables["call_categories"], labels))
    )
    return labelled_df.select(
        "call_id", "call_category", "cue_matches", "second_category"
    )


def text_extract_product(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the first catalog product that the caller mentions in each call."""
    tables = Tables.of(spark, data)
    return tables.labelled(tables.product).select(
        "call_id", "product_name", "product_category"
    )


def text_extract_product_fuzzy(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the product mentioned in each call, allowing an edit distance of at most one."""
    tables = Tables.of(spark, data)
    labelled_df = tables.labelled(FuzzyProductRule(tables.products))
    return labelled_df.select("call_id", "product_name", "edits")


def text_discover_categories(spark: SparkSession, data: Data, k: int = 50) -> DataFrame:
    """Return candidate categories: the content words and bigrams that occur in the most calls."""
    tables = Tables.of(spark, data)
    return terms.discover_terms(tables.transcripts, tables.content, k)


def classify_by_discovered_terms(
    spark: SparkSession, data: Data, k: int = 20
) -> DataFrame:
    """Classify calls into categories discovered from the corpus, without predefined cues."""
    tables = Tables.of(spark, data)
    rule = CategoryRule(terms.terms_as_cues(text_discover_categories(spark, tables, k)))
    return tables.labelled(rule).selectExpr(
        "call_id", "call_category AS discovered_category", "cue_matches AS matches"
    )


def grow_category_cues(spark: SparkSession, data: Data) -> DataFrame:
    """Learn additional cues for each category from the calls that match its existing cues."""
    tables = Tables.of(spark, data)
    cues = category_cues(tables["call_categories"])
    return terms.expand_cues(tables.transcripts, cues, tables.content)


def complaint_terms(spark: SparkSession, data: Data) -> DataFrame:
    """Return the content words most associated with negative calls in each category."""
    tables = Tables.of(spark, data)
    return terms.get_top_complaint_terms(
        tables.labelled(tables.category, tables.sentiment, tables.content)
    )


def text_summarize_group(spark: SparkSession, data: Data, n: int = 3) -> DataFrame:
    """Summarize each category with its most representative caller sentences."""
    tables = Tables.of(spark, data)
    labelled_df = tables.labelled(tables.category, tables.content).dropna(
        subset="call_category"
    )
    return summaries.typical_sentences(
        labelled_df, ["call_category"], tables.content, n
    )


def write_call_summaries(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    load_writer: Callable[[], user_models.Summarizer] | None = None,
) -> DataFrame:
    """Write a short text summary for each category and month to the warehouse.

    `load_writer` loads the summarization model. If it is omitted, a fixed template is used.
    """
    tables = Tables.of(spark, data)
    labelled_df = tables.labelled(tables.category, tables.sentiment, tables.content)
    briefs_df = summaries.build_monthly_briefs(labelled_df, tables.content)
    if load_writer is None:
        summaries_df = summaries.summarize_with_template(briefs_df)
    else:
        # The input is small, but inference is slow, so repartition to use all cores.
        repartitioned_df = briefs_df.repartition(spark.sparkContext.defaultParallelism)
        summaries_df = user_models.summarize_with_model(repartitioned_df, load_writer)
    return Warehouse.at(spark, target).replace(CALL_SUMMARIES, summaries_df)


def text_model_scoring(
    spark: SparkSession,
    data: Data,
    target: Target = None,
    load_scorer: Callable[[], user_models.Scorer] | None = None,
    score_type: str = "double",
) -> DataFrame:
    """Score each call with a user-supplied model and write the labels and scores to the warehouse.

    If `load_scorer` is omitted, a sample model sums lexicon strengths into an integer score.
    """
    tables = Tables.of(spark, data)
    if load_scorer is None:
        load_scorer = user_models.make_lexicon_scorer_loader(tables["lexicon"])
        score_type = "bigint"
    scored_df = user_models.score_with_model(
        tables.transcripts, load_scorer, score_type=score_type
    )
    scored_df = scored_df.select("call_id", "model_label", "model_score")
    return Warehouse.at(spark, target).replace(MODEL_SCORES, scored_df)


def parse_model_replies(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each logged JSON reply from the external model into a status and a single label."""
    return deduplicate_replies(Tables.of(spark, data)["model_replies"])


def label_agreement(spark: SparkSession, data: Data) -> DataFrame:
    """Build confusion matrices of rule-based sentiment and category against manual reviews."""
    tables = Tables.of(spark, data)
    reviews_df = tables["call_reviews"]
    labelled_df = label_calls(
        among_calls(tables.transcripts, reviews_df), *tables.labellers
    )
    label_columns = {"sentiment": "overall_sentiment", "category": "call_category"}
    return confusion(labelled_df, reviews_df, label_columns).withColumnRenamed(
        "label", "rule_label"
    )
