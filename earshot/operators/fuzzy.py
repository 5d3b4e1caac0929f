"""Fuzzy matching of product names in transcripts, within an edit distance of 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from earshot.cluster.evaluation import compute_once
from earshot.functions import text
from earshot.operators.labels import CALLER_WORDS
from earshot.operators.phrases import PhraseList


class FuzzyProductRule:
    """Adds the matched catalog `product_name` and its edit distance, `edits` (0 or 1).

    An n-word name is compared with n-grams of the caller's words. Matches are ranked by earliest
    position, then most words, then lowest edit distance, then name in ascending order.

    Two lossless blocking filters limit the comparisons. A single edit affects only one word, so a
    multi-word match has the name's first or second word intact. It also affects only one half of
    an n-gram, so the other half is a prefix or suffix of the name.
    """

    def __init__(self, products: DataFrame):
        names = (
            products.select(
                "product_name", text.name_words(col("product_name")).alias("words")
            )
            .selectExpr(
                "*", "size(words) AS span", "array_join(words, ' ') AS spelling"
            )
            .where("span > 0")
        )
        self._has_single_words = not names.where("span = 1").isEmpty()
        self._anchors = PhraseList(
            names.where("span > 1")
            .selectExpr("span", "posexplode(slice(words, 1, 2)) AS (place, phrase)")
            .groupBy("phrase")
            .agg(
                expr("collect_set(span) FILTER (WHERE place = 0) AS spans_as_first"),
                expr("collect_set(span) FILTER (WHERE place = 1) AS spans_as_second"),
            )
        )
        widths = (
            "explode(sequence(length(spelling) - 1, length(spelling) + 1)) AS width"
        )
        blocking_keys = f"explode({_half_keys('spelling', 'width', 'span')}) AS phrase"
        self._halves = PhraseList(
            names.selectExpr("*", widths).selectExpr(
                blocking_keys, "spelling", "product_name"
            )
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        blocking_keys = _half_keys("run.spelling", "length(run.spelling)", "run.span")
        rows = self._with_runs(rows)
        rows = rows.withColumn(
            "_keys", expr(f"flatten(transform(_runs, run -> {blocking_keys}))")
        )
        rows = self._halves.find(rows, "_keys", "_names")

        ngram = "_runs[int(key_no div 2)]"
        comparison = f"""struct(
            {ngram}.position,
            -{ngram}.span,
            levenshtein({ngram}.spelling, name.spelling, 1) AS edits,
            name.product_name AS product_name)"""
        candidates = f"transform(_names, (names, key_no) -> transform(names, name -> {comparison}))"
        # `levenshtein` returns -1 when the distance exceeds the threshold.
        matches = (
            f"filter(flatten(array_compact({candidates})), pair -> pair.edits >= 0)"
        )
        return compute_once(rows, _best=f"array_min({matches})").selectExpr(
            "* EXCEPT (_runs, _keys, _names, _best)",
            "_best.product_name",
            "_best.edits",
        )

    def _with_runs(self, rows: DataFrame) -> DataFrame:
        """Add `_runs`: the `position`, `span` and `spelling` of each candidate n-gram."""
        current_spans = "anchor[0].spans_as_first"
        next_spans = "get(_anchors, i + 1)[0].spans_as_second"
        spans = f"coalesce(array_union({current_spans}, {next_spans}), {current_spans}, {next_spans})"
        if self._has_single_words:
            spans = f"concat(array(1), coalesce({spans}, array()))"
        ngram = f"""struct(
            i AS position,
            span AS span,
            array_join(slice({CALLER_WORDS}, i + 1, span), ' ') AS spelling)"""
        ngrams_by_word = (
            f"transform(_anchors, (anchor, i) -> transform({spans}, span -> {ngram}))"
        )
        is_single_line = f"NOT contains(run.spelling, '{text.LINE_END}')"
        ngrams = f"filter(flatten(array_compact({ngrams_by_word})), run -> {is_single_line}) AS _runs"
        with_anchors = self._anchors.find(rows, CALLER_WORDS, "_anchors")
        return with_anchors.selectExpr("* EXCEPT (_anchors)", ngrams)


def _half_keys(spelling: str, char_count: str, word_count: str) -> str:
    """Build SQL for two single-token blocking keys from the prefix and suffix of `spelling`.

    The prefix and suffix are sized to match the halves of an n-gram of `char_count` characters.
    """
    prefix_len = f"int({char_count} div 2)"
    suffix_len = f"int(({char_count} + 1) div 2)"
    parts = (f"left({spelling}, {prefix_len})", f"right({spelling}, {suffix_len})")
    keys = (
        f"concat_ws('|', {word_count}, {char_count}, {side}, replace({part}, ' ', '_'))"
        for side, part in enumerate(parts)
    )
    return f"array({', '.join(keys)})"
