"""Exact top-k word frequencies per language, without shuffling the full vocabulary.

Most distinct words are long and rare, while most frequent words are short. Short words are
therefore counted individually, and long words are aggregated into a fixed number of hash slots.
A slot's count is an upper bound for every word in it, so only slots that reach the count of the
k-th most frequent short word are recounted per word. Most corpora have no such slots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earshot.cluster.ordering import top_k
from earshot.cluster.sizes import fits_broadcast
from earshot.cluster.storage import materialize
from earshot.llm.columns import words_of

_ALL_LETTERS = r"\A[\p{L}\p{M}]+\z"

# These two settings only affect performance, never the result.
_SHORT_WORD_LENGTH = 5
_HASH_SLOTS = 4096


def most_common_words(documents: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `words` per `lang`, with their `word_shares` of its total word count.

    Only alphabetic words are listed, with ties broken alphabetically. Null languages and languages
    with no alphabetic words are omitted.
    """
    docs = documents.where("lang IS NOT NULL").select("lang", "text")
    short_word = when(col("slot").isNull(), col("word")).alias("word")
    counts = materialize(
        _word_occurrences(docs).groupBy("lang", "slot", short_word).count()
    )
    top_words = _top_words(counts, k)

    thresholds = top_words.where(col("rank") == k).selectExpr("lang", "count AS bar")
    slots = counts.where("slot IS NOT NULL").join(thresholds, "lang", "left")
    candidates = materialize(
        slots.where("count >= coalesce(bar, 0)").select("lang", "slot")
    )
    if not candidates.isEmpty():
        top_words = _top_words(
            top_words.drop("rank").union(_long_word_counts(docs, candidates)), k
        )

    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    entry = struct("rank", "word", (col("count") / col("total")).alias("share"))
    return (
        top_words.join(totals, "lang")
        .groupBy("lang")
        .agg(sort_array(collect_list(entry)).alias("common"))
        .selectExpr("lang", "common.word AS words", "common.share AS word_shares")
    )


def _word_occurrences(documents: DataFrame) -> DataFrame:
    """Return one (`lang`, `word`, `slot`) row per occurrence. `slot` is null for short words."""
    words = documents.select("lang", explode(words_of(col("text"))).alias("word"))
    slot = pmod(xxhash64("word"), lit(_HASH_SLOTS))
    return words.withColumn("slot", when(length("word") > _SHORT_WORD_LENGTH, slot))


def _top_words(counts: DataFrame, k: int) -> DataFrame:
    alphabetic_df = counts.where(col("word").rlike(_ALL_LETTERS)).select(
        "lang", "word", "count"
    )
    return top_k(alphabetic_df, [desc("count"), "word"], k, ["lang"])


def _long_word_counts(documents: DataFrame, slots: DataFrame) -> DataFrame:
    """Count the words in `slots`, or all long words if `slots` is too large to broadcast."""
    if fits_broadcast(slots):
        occurrences = _word_occurrences(documents.join(slots, "lang", "left_semi"))
        occurrences = occurrences.join(slots, ["lang", "slot"], "left_semi")
    else:
        occurrences = _word_occurrences(documents).where("slot IS NOT NULL")
    return occurrences.groupBy("lang", "word").count()
