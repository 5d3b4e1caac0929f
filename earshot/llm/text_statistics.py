"""Document-level text metrics as column expressions, shared by the quality rules and classifier.

Each metric is computed from a single row, so none needs a shuffle.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from earshot.llm.columns import WORD, array_sum, let, record, share, words_of

# Every character is in one of these. `lower` includes marks and the letters of caseless scripts.
CHARACTER_CLASSES = ("lower", "space", "upper", "digit", "punctuation", "symbol")

REPEAT_WINDOW = 5

# Java's regex engine uses a lookup table for individually listed characters, but not for ranges.
_LOWER_OR_BLANK = rf"[[{string.ascii_lowercase} ][\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]]"
_RARE_CHARACTERS = {
    "space": r"\s",
    "upper": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@/\\_]]",
    "markup": r"[#*$%&|<>]",
}


def count_characters(text: Column) -> Column:
    """Return a struct of counts: `all` characters, each class, and `markup` symbols (#*$%&|<>)."""
    text = coalesce(text, lit(""))

    def count_rare_chars(rare_chars: Column) -> Column:
        counts = {
            name: length(rare_chars)
            - length(regexp_replace(rare_chars, f"{pattern}+", ""))
            for name, pattern in _RARE_CHARACTERS.items()
        }
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        return record(
            all=length(text), blank=n_spaces, rare=length(rare_chars), **counts
        )

    def derive_class_counts(counts: Column) -> Column:
        return record(
            all=counts["all"],
            lower=counts["all"] - counts["blank"] - counts["rare"],
            space=counts["blank"] + counts["space"],
            symbol=counts["rare"]
            - counts["space"]
            - counts["upper"]
            - counts["digit"]
            - counts["punctuation"],
            **{
                name: counts[name]
                for name in ("upper", "digit", "punctuation", "markup")
            },
        )

    # Stripping lowercase letters and spaces leaves a few percent of prose, which is cheap to classify.
    return let(
        let(regexp_replace(text, f"{_LOWER_OR_BLANK}+", ""), count_rare_chars),
        derive_class_counts,
    )


def class_shares(counts: Column) -> list[Column]:
    """Return the share of each of the `CHARACTER_CLASSES`, given a `count_characters` result."""
    return [share(counts[name], counts["all"]) for name in CHARACTER_CLASSES]


class ScannedText:
    """A text with its precomputed words, lines and character counts, reused across metrics."""

    def __init__(self, content: Column, scanned: Column):
        self.content = content
        self.words = scanned["words"]
        self.n_words = size(self.words)
        self.characters = scanned["characters"]
        self.n_chars = self.characters["all"]
        self.word_chars = self.n_chars - self.characters["space"]
        self._lines = scanned["lines"]
        self.n_lines = size(self._lines)

    def duplicate_lines(self) -> Column:
        """Count the lines that contain a word and duplicate an earlier line."""
        return self.n_lines - size(array_distinct(self._lines))

    def repeated_words(self) -> Column:
        """Count the words covered by any `REPEAT_WINDOW`-word n-gram that occurs more than once."""
        return when(
            self.n_words > REPEAT_WINDOW, let(self.words, _count_repeated_words)
        ).otherwise(0)


def compute_text_metrics(
    text: Column, metrics_fn: Callable[[ScannedText], Column]
) -> Column:
    """Scan a text once and apply `metrics_fn` to the result. A null text is treated as empty."""
    text = coalesce(text, lit(""))
    scans = record(
        words=words_of(text),
        characters=count_characters(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    return let(scans, lambda scanned: metrics_fn(ScannedText(text, scanned)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Comparing hashes rules out most texts, and most n-grams in the remaining texts. Only n-grams
    with matching hashes are built as strings and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def pack_hash_and_start(ngram_hash: Column, start: Column) -> Column:
        return shiftleft(ngram_hash, 32) + start

    def resolve_ngram(packed: Column) -> Column:
        return let(
            packed.bitwiseAND(2**32 - 1).cast("int"),
            lambda start: record(text=concat_ws(" ", *get_ngram(start)), start=start),
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_to_duplicates(
            transform(hashes, pack_hash_and_start),
            lambda packed: shiftright(packed, 32),
        )
        duplicates = _filter_to_duplicates(
            transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
        )
        n_covered = let(sort_array(duplicates["start"]), _count_covered_words)
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return let(
        transform(starts, lambda start: xxhash64(*get_ngram(start))), count_from_hashes
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their keys first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

    return array_sum(transform(starts, count_new_words), "int")
