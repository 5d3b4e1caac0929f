"""Filter out documents whose character or common-word distribution is atypical for their language.

Each language has two reference histograms: one over character classes, and one over its most
common words plus a bin for all other words. A document is compared with both by Jensen-Shannon
distance, which ranges from 0 for identical histograms to 1 for disjoint ones. Only built-in Spark
expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    replace,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from earshot.cluster.joins import skew_aware_join, quoted, unique_column_name
from earshot.cluster.storage import ScratchScope, materialize
from earshot.llm.columns import with_struct_fields, array_sum, let, record, share
from earshot.llm.common_words import most_common_words
from earshot.llm.text_statistics import (
    ScannedText,
    class_shares,
    count_characters,
    compute_text_metrics,
)


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum allowed distance between a histogram and its reference.

    Short texts have more sampling noise, so the squared limit is
    `distance ** 2 + allowance / length`, and texts shorter than `min_length` skip the check.
    """

    distance: float
    allowance: float
    min_length: int

    def exceeded(self, distance: Column, length: Column) -> Column:
        """Return whether the distance exceeds the length-adjusted limit, or false if it is null."""
        limit = sqrt(self.distance**2 + share(lit(self.allowance), length))
        return coalesce(distance > limit, lit(False))


@dataclass(frozen=True)
class QualityLimits:
    """Quality rule thresholds. Lengths are in characters for `characters` and words for `words`."""

    min_words: int = 10
    max_repeated_percent: int = 20
    characters: DistanceLimit = DistanceLimit(
        distance=0.15, allowance=40, min_length=100
    )
    words: DistanceLimit = DistanceLimit(distance=0.28, allowance=6, min_length=50)

    def diverges(
        self, text: ScannedText, character_distance: Column, word_distance: Column
    ) -> Column:
        """Return whether either distance exceeds its limit, or both do without the allowance.

        Sampling noise rarely distorts both histograms of the same text.
        """
        both_exceeded = (character_distance > self.characters.distance) & (
            word_distance > self.words.distance
        )
        return (
            self.characters.exceeded(character_distance, text.n_chars)
            | self.words.exceeded(word_distance, text.n_words)
            | coalesce(both_exceeded, lit(False))
        )


def fit_references(
    documents: DataFrame, common_words: int = 16, min_documents: int = 5
) -> DataFrame:
    """Fit the reference histograms for each `lang` from all of its documents.

    Returns `lang`, its number of `documents`, `class_shares`, the common `words` and their
    `word_shares`. Class shares are medians over documents and common words must be alphabetic,
    so a minority of low-quality documents cannot distort the reference. Texts without words are
    excluded, and a language with fewer than `min_documents` remaining gets no reference. The null
    language gets class shares but no words. Word frequency ties are broken alphabetically.
    """
    counts = col("counts")
    # Rounding limits the exact median's aggregation state to 1,001 distinct values.
    medians = [
        F.median(F.round(class_share, 3)) for class_share in class_shares(counts)
    ]
    character_stats = (
        with_struct_fields(
            documents.select("lang", "text"),
            record(counts=count_characters(col("text"))),
        )
        .where(counts["space"] < counts["all"])
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), array(*medians).alias("medians"))
        .where(col("documents") >= min_documents)
    )
    total = array_sum(col("medians"), "double")
    shares = transform("medians", lambda median: try_divide(median, total))
    references = character_stats.select(
        "lang", "documents", shares.alias("class_shares")
    )
    with ScratchScope() as scope:
        words = most_common_words(documents, common_words)
        return scope.keep(references.join(words, "lang", "left"))


def assess_quality(
    documents: DataFrame,
    references: DataFrame,
    limits: QualityLimits = QualityLimits(),
    other_languages: int = 8,
) -> DataFrame:
    """Add quality metrics and a verdict to each document, replacing columns of the same names.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed` (too
    short or too repetitive), `character_distance`, `word_distance` and `kept`. A document whose
    words do not match its `lang` is also compared with the top `other_languages` languages by
    document count, so that a wrong language tag does not cause it to be rejected.

    A distance is null, and its check passes, if the text is too short or its language has no
    reference. A null or empty text has no words and fails the base rule. Texts are never
    truncated, a distance equal to its limit passes, and duplicate rows get the same result.
    """
    verdict_col = unique_column_name("verdict", documents)
    assessed = _with_verdict(
        documents, references, limits, other_languages, verdict_col
    )
    return with_struct_fields(assessed, col(verdict_col)).drop(verdict_col)


def filter_by_quality_rules(
    documents: DataFrame,
    references: DataFrame,
    limits: QualityLimits = QualityLimits(),
    other_languages: int = 8,
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with the input columns unchanged."""
    verdict_col = unique_column_name("verdict", documents)
    assessed = _with_verdict(
        documents, references, limits, other_languages, verdict_col
    )
    return assessed.where(col(verdict_col)["kept"]).drop(verdict_col)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)) / 2)

    terms = zip_with(left, right, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p))
    return sqrt(F.abs(array_sum(terms, "double")))


def _with_verdict(
    documents: DataFrame,
    references: DataFrame,
    limits: QualityLimits,
    other_languages: int,
    output_col: str,
) -> DataFrame:
    ranked_references = references.where("words IS NOT NULL").orderBy(
        desc("documents"), "lang"
    )
    fallbacks = [
        (lit(row.words), lit(row.word_shares))
        for row in ranked_references.take(other_languages)
    ]

    join_key = unique_column_name("language", documents)
    reference_col = unique_column_name("reference", documents)
    # A struct key makes the join null-safe, so the null language also matches its reference.
    keyed_references = references.select(
        struct("lang").alias(join_key), struct("*").alias(reference_col)
    )
    joined = skew_aware_join(
        documents.withColumn(join_key, struct("lang")), keyed_references, join_key
    )
    verdict = compute_text_metrics(
        col("text"),
        lambda text: _evaluate_rules(text, col(reference_col), fallbacks, limits),
    )
    return joined.select(
        *map(quoted, documents.columns), explode(array(verdict)).alias(output_col)
    )


def _evaluate_rules(
    text: ScannedText,
    reference: Column,
    fallbacks: list[tuple[Column, Column]],
    limits: QualityLimits,
) -> Column:
    def apply_language_fallback(distance: Column) -> Column:
        distances = array(
            distance, *(_word_distance(text, *fallback) for fallback in fallbacks)
        )
        return when(distance > limits.words.distance, array_min(distances)).otherwise(
            distance
        )

    character_shares = array(*class_shares(text.characters))
    character_distance = jensen_shannon(character_shares, reference["class_shares"])
    word_distance = _word_distance(text, reference["words"], reference["word_shares"])
    counts = {
        "n_words": text.n_words,
        "word_chars": text.word_chars,
        "n_symbols": text.characters["markup"],
        "n_dup_lines": text.duplicate_lines(),
        "n_repeat_words": text.repeated_words(),
    }
    metrics_struct = record(
        **{name: count.cast("long") for name, count in counts.items()},
        character_distance=when(
            text.n_chars >= limits.characters.min_length, character_distance
        ),
        word_distance=when(
            text.n_words >= limits.words.min_length,
            let(word_distance, apply_language_fallback),
        ),
    )

    def add_verdict(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > limits.max_repeated_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < limits.min_words) | is_repetitive
        diverges = limits.diverges(
            text, metrics["character_distance"], metrics["word_distance"]
        )
        passed = ~(base_failed | diverges)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(metrics_struct, add_verdict)


def _word_distance(
    text: ScannedText, common_words: Column, reference_shares: Column
) -> Column:
    """Compute the Jensen-Shannon distance between a text's common-word histogram and a reference.

    A single regex extracts all the common words, and each is then counted within those matches.
    """

    def compute_word_shares(matched_text: Column) -> Column:
        def count_occurrences(padded_word: Column) -> Column:
            removed_bytes = octet_length(matched_text) - octet_length(
                replace(matched_text, padded_word)
            )
            return removed_bytes / octet_length(padded_word)

        return transform(
            common_words,
            lambda word: share(count_occurrences(_pad_with_spaces(word)), text.n_words),
        )

    def append_other_bin(shares: Column) -> Column:
        return array_append(shares, F.abs(1 - array_sum(shares, "double")))

    pattern = concat(
        lit(r"\s(\Q"), array_join(common_words, r"\E|\Q"), lit(r"\E)(?=\s)")
    )
    matches = regexp_extract_all(_pad_with_spaces(text.content), pattern, 1)
    observed_shares = let(
        _pad_with_spaces(array_join(matches, "  ")), compute_word_shares
    )
    return jensen_shannon(
        let(observed_shares, append_other_bin), append_other_bin(reference_shares)
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))
