"""Rule-based call labels: sentiment, category and product.

Each rule is a callable that adds columns to a DataFrame containing `CALLER_WORDS`. `label_calls`
tokenizes the transcripts once and applies any number of rules in the same pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    flatten,
)

from earshot.cluster.evaluation import compute_once
from earshot.functions import text
from earshot.functions.scores import rounded_ratio
from earshot.operators.phrases import PhraseList

CALLER_WORDS = "caller_words"
HAS_CALLER_WORDS = (
    f"coalesce(exists({CALLER_WORDS}, word -> word <> '{text.LINE_END}'), false)"
)

# A negator flips the polarity of cues up to this many words after it on the same line.
NEGATION_WINDOW = 3
# A call with cues of both polarities is mixed unless one count exceeds this multiple of the other.
DOMINANCE_RATIO = 2

Labeller = Callable[[DataFrame], DataFrame]


def labeller_signature(labellers: Sequence[Labeller]) -> str:
    """Identify a set of models by concatenating their `signature` attributes. Rules have none."""
    return " ".join(
        filter(None, (getattr(labeller, "signature", "") for labeller in labellers))
    )


def with_caller_words(calls: DataFrame, transcript: Column | None = None) -> DataFrame:
    """Add `CALLER_WORDS`, the array of tokens from the caller's lines."""
    tokens = text.caller_words(col("transcript") if transcript is None else transcript)
    return calls.withColumn(CALLER_WORDS, tokens)


def label_calls(
    calls: DataFrame, *labellers: Labeller, transcript: Column | None = None
) -> DataFrame:
    """Add each labeller's columns to every call without adding or dropping rows.

    Pass `transcript` to label an expression other than the `transcript` column.
    """
    rows = with_caller_words(calls, transcript)
    for labeller in labellers:
        rows = labeller(rows)
    return rows.drop(CALLER_WORDS)


class SentimentRule:
    """Adds `positive_cues`, `negative_cues`, `overall_sentiment` and `sentiment_polarity`.

    Each positive or negative lexicon word is a cue for its own polarity, or for the opposite one
    when it closely follows a negator (based on Hutto and Gilbert, "VADER", ICWSM 2014). The label
    and the polarity are null when there are no caller words.
    """

    def __init__(self, lexicon: DataFrame):
        role = "CASE kind WHEN 'positive' THEN 'p' WHEN 'negative' THEN 'n' ELSE '!' END AS role"
        cues = lexicon.where("kind IN ('positive', 'negative', 'negator')")
        line_end = lexicon.sparkSession.sql(f"VALUES ('{text.LINE_END}', '/')")
        self._words = PhraseList(
            cues.selectExpr("word AS phrase", role).union(line_end)
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        # Encode the call as one character per token: "not very good" becomes "/!.p/".
        token_roles = "transform(_roles, found -> get(found, 0).role)"
        encoded_roles = expr(f"coalesce(array_join({token_roles}, '', '.'), '')")
        rows = compute_once(
            self._words.find(rows, CALLER_WORDS, "_roles").withColumn(
                "_roles", encoded_roles
            ),
            positive_cues=_count_cues("p", "n"),
            negative_cues=_count_cues("n", "p"),
            _spoke="btrim(_roles, '/') <> ''",
        )

        label = f"""CASE
            WHEN NOT _spoke THEN NULL
            WHEN positive_cues > {DOMINANCE_RATIO} * negative_cues THEN 'positive'
            WHEN negative_cues > {DOMINANCE_RATIO} * positive_cues THEN 'negative'
            WHEN positive_cues > 0 THEN 'mixed'
            ELSE 'neutral' END"""
        polarity = rounded_ratio(
            expr("if(_spoke, positive_cues - negative_cues, NULL)"),
            expr("greatest(positive_cues + negative_cues, 1)"),
        )
        label_cols = {"overall_sentiment": expr(label), "sentiment_polarity": polarity}
        return rows.withColumns(label_cols).drop("_roles", "_spoke")


def _count_cues(polarity: str, opposite: str) -> str:
    """Build SQL that counts non-negated `polarity` cues plus negated `opposite` cues."""
    negated = f"![^/]{{1,{NEGATION_WINDOW}}}"
    pattern = f"[pn](?:(?<={polarity})(?<!{negated})|(?<={opposite})(?<={negated}))"
    return f"bigint(regexp_count(_roles, '{pattern}'))"


class CategoryRule:
    """Adds `call_category`, its number of `cue_matches` and the runner-up `second_category`.

    `cues` has the columns `phrase`, `label` and `place`. The label with the most matches is chosen,
    with ties broken by the lowest `place`. The category is null if no cue matches.
    """

    def __init__(self, cues: DataFrame):
        self._cues = PhraseList(cues.select("phrase", "place", "label"))

    def __call__(self, rows: DataFrame) -> DataFrame:
        matches_by_label = """transform(
            array_distinct(_cues.place), place -> filter(_cues, cue -> cue.place = place))"""
        ranked_labels = f"""sort_array(transform({matches_by_label}, found ->
            struct(-size(found) AS deficit, found[0].place AS place, found[0].label AS label)))"""
        rows = self._cues.find(rows, CALLER_WORDS, "_cues")
        rows = rows.withColumn("_cues", flatten(array_compact("_cues")))
        rows = compute_once(rows, _standings=ranked_labels)
        return rows.selectExpr(
            "* EXCEPT (_cues, _standings)",
            "get(_standings, 0).label AS call_category",
            "bigint(coalesce(-get(_standings, 0).deficit, 0)) AS cue_matches",
            "get(_standings, 1).label AS second_category",
        )


def category_cues(
    categories: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Explode the category table to one row per cue, in the schema `CategoryRule` expects.

    `labels` sets the candidate categories and their order, defaulting to all those in the table.
    A candidate missing from the table uses its own name as its cue.
    """
    if labels is not None:
        candidates = categories.sparkSession.createDataFrame(
            list(enumerate(dict.fromkeys(labels), start=1)),
            "category_id bigint, category string",
        )
        fallback_cues = array(text.as_phrase(col("category")))
        categories = candidates.join(categories.drop("category_id"), "category", "left")
        categories = categories.withColumn("cues", coalesce("cues", fallback_cues))
    return categories.select(
        explode("cues").alias("phrase"),
        col("category_id").alias("place"),
        col("category").alias("label"),
    )


class ProductRule:
    """Adds the catalog `product_name` and `product_category` of the product the caller mentions.

    Matches are ranked by earliest position, then longest phrase, then name in ascending order.
    Matching ignores case and punctuation but requires exact spelling.
    """

    def __init__(self, products: DataFrame):
        phrase = text.as_phrase(col("product_name")).alias("phrase")
        self._names = PhraseList(
            products.select(phrase, "product_name", "product_category")
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        rows = self._names.find(rows, CALLER_WORDS, "_named")
        rows = compute_once(rows, _first="get(flatten(array_compact(_named)), 0)")
        return rows.selectExpr(
            "* EXCEPT (_named, _first)",
            "_first.product_name",
            "_first.product_category",
        )
