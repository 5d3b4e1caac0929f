"""Vocabulary-based phrase matching over token arrays.

Sentiment words, category cues and product names are all matched here.
"""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr, from_json, lit, sha2, unhex
from pyspark.sql.types import StructType

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.storage import materialize

# A vocabulary within both limits is inlined into the query plan; a larger one is joined.
INLINE_ENTRIES = 20_000
MAX_INLINE_CHARACTERS = 4_000_000

_ENTRIES_PER_BUCKET = 8


class PhraseList:
    """A lookup table with a `phrase` column (lower-case, space-separated) and any payload columns.

    A vocabulary within the inline limits is matched per row, with no shuffle. A larger one is
    matched with a join on `phrase`, which gives the same result.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.where("phrase <> ''")
        head = self._entries.take(INLINE_ENTRIES + 1)
        can_inline = (
            len(head) <= INLINE_ENTRIES
            and len(json.dumps(head)) <= MAX_INLINE_CHARACTERS
        )
        self._inline = [row.asDict() for row in sorted(head)] if can_inline else None

    def find(self, rows: DataFrame, words: str, output: str) -> DataFrame:
        """Add `output`: for each token in `words`, the array of entries whose phrase starts there.

        Each entry is a struct of the payload columns. Matches are sorted by longest phrase, then
        by entry in ascending order. Positions with no match have a null or empty array.
        """
        if self._inline is None:
            return self._find_by_join(rows, words, output)
        rows = rows.withColumn("_buckets", self._buckets)
        return rows.withColumn(output, expr(self._find_inline(words))).drop("_buckets")

    def blank_out(self, rows: DataFrame, words: str, output: str) -> DataFrame:
        """Add `output`: the `words` array with each token in the vocabulary replaced by null."""
        if self._inline is None:
            rows = self._find_by_join(rows, words, output)
            in_vocabulary = f"array_contains({output}[i].phrase, word)"
        else:
            in_vocabulary = _in_list_sql(
                "word", {entry["phrase"] for entry in self._inline}
            )
        masked_words = (
            f"transform({words}, (word, i) -> if({in_vocabulary}, NULL, word))"
        )
        return rows.withColumn(output, expr(masked_words))

    def _find_inline(self, words: str) -> str:
        """Build SQL that matches `words` against the inlined vocabulary.

        Only tokens that start a phrase need a full lookup, so most cost a single hash probe.
        """

        def lookup_sql(phrase: str) -> str:
            return f"get(_buckets, int(crc32(binary({phrase})) % {self._bucket_count}))[{phrase}]"

        phrases = {entry["phrase"] for entry in self._inline}
        lengths = sorted({phrase.count(" ") + 1 for phrase in phrases}, reverse=True)
        if lengths in ([], [1]):
            matches = lookup_sql("word")
        else:
            ngrams = (
                f"array({', '.join(_ngram_sql(words, length) for length in lengths)})"
            )
            matched_ngrams = f"filter({ngrams}, run -> {_in_list_sql('run', phrases)})"
            matches = (
                f"flatten(transform({matched_ngrams}, run -> {lookup_sql('run')}))"
            )
        starts_phrase = _in_list_sql(
            "word", {phrase.partition(" ")[0] for phrase in phrases}
        )
        return f"transform({words}, (word, i) -> if({starts_phrase}, {matches}, NULL))"

    @property
    def _bucket_count(self) -> int:
        return len(self._inline) // _ENTRIES_PER_BUCKET + 1

    @cached_property
    def _buckets(self) -> Column:
        """A literal column holding the entries, keyed by phrase.

        Spark map lookups are linear scans, so entries are hash-bucketed into many small maps.
        """
        buckets = [defaultdict(list) for _ in range(self._bucket_count)]
        for entry in self._inline:
            phrase = entry["phrase"]
            buckets[zlib.crc32(phrase.encode()) % len(buckets)][phrase].append(entry)
        payload_schema = StructType(
            [field for field in self._entries.schema if field.name != "phrase"]
        )
        buckets_schema = f"array<map<string,array<{payload_schema.simpleString()}>>>"
        return from_json(lit(json.dumps(buckets)), buckets_schema)

    def _find_by_join(self, rows: DataFrame, words: str, output: str) -> DataFrame:
        if rows.isStreaming:
            raise ValueError(
                "A vocabulary of this size must be matched batch by batch."
            )
        max_length = self._entries.selectExpr("max(size(split(phrase, ' ')))").first()[
            0
        ]
        ngrams = ", ".join(
            _ngram_sql(words, length) for length in range(max_length, 0, -1)
        )

        # Deduplicate texts before matching, so group size is bounded by a single text.
        keyed = rows.withColumn("_text", unhex(sha2(array_join(words, " "), 256)))
        candidates = (
            keyed.select("_text", words)
            .distinct()
            .selectExpr(
                "_text", f"posexplode(transform({words}, (word, i) -> array({ngrams})))"
            )
            .selectExpr(
                "_text", "pos AS position", "posexplode(col) AS (brevity, phrase)"
            )
        )
        entries = self._entries.selectExpr("phrase", "struct(*) AS entry")
        sorted_entries = "sort_array(collect_list(struct(brevity, entry)) FILTER (WHERE entry IS NOT NULL))"
        matches = (
            skew_aware_join(candidates, entries, "phrase")
            .groupBy("_text", "position")
            .agg(expr(f"if(count(entry) > 0, {sorted_entries}.entry, NULL) AS found"))
            .groupBy("_text")
            .agg(
                expr(
                    f"sort_array(collect_list(struct(position, found))).found AS {output}"
                )
            )
        )
        return skew_aware_join(keyed, materialize(matches), "_text").select(
            *rows.columns, output
        )


def _ngram_sql(words: str, length: int) -> str:
    """Build SQL for the n-gram starting with `word` at index `i`, or null if it overruns `words`."""
    next_words = "".join(
        f", ' ', get({words}, i + {offset})" for offset in range(1, length)
    )
    return f"concat(word{next_words})" if next_words else "word"


def _in_list_sql(value: str, texts: Iterable[str]) -> str:
    escaped = (
        re.sub(r"['\\$]", lambda m: f"\\u{ord(m[0]):04x}", text)
        for text in sorted(texts)
    )
    literals = ", ".join(f"'{text}'" for text in escaped)
    return f"{value} IN ({literals})" if literals else "false"
