"""Split transcripts into turns, caller lines, sentences, words and n-grams.

A transcript has one turn per line, tagged `Agent:` or `Customer:`. Agents are routinely cheerful
or apologetic, so labels are derived from the caller's lines only.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

# Sentinel token that ends each line in a word array, so phrases and negation never span lines.
LINE_END = "\n"

WORD_CHARACTER = r"[\p{L}\p{N}'’]"

_PADDING = " \t\r"
_AGENT_LINE_OR_CALLER_TAG = r"(?di:[ \t]*(?:agent:.*|customer:))"

# Matches a run of words and spaces, or a line break. ASCII characters are listed individually
# because Java matches them with a table lookup, which is much faster than its Unicode classes.
_WORD_RUN = rf"[[{string.ascii_letters}{string.digits}' ][\p{{L}}\p{{N}}’]]+|\n"


def strip_padding(text: Column) -> Column:
    """Trim spaces, tabs and carriage returns, but no other whitespace."""
    return btrim(text, lit(_PADDING))


def caller_text(transcript: Column) -> Column:
    """Blank out agent lines and strip caller tags, preserving untagged lines."""
    lines = concat(lit("\n"), transcript)
    return regexp_replace(lines, rf"\n{_AGENT_LINE_OR_CALLER_TAG}", "\n")


def words(text: Column) -> Column:
    """Tokenize into lowercase words (letters, digits, apostrophes), ending lines in `LINE_END`."""
    return _words(concat(text, lit("\n")), f"({_WORD_RUN})")


def caller_words(transcript: Column) -> Column:
    """Compute `words(caller_text(transcript))` in a single pass over the text."""
    lines = concat(lit("\n"), transcript, lit("\n"))
    return _words(lines, rf"({_WORD_RUN})(?:(?<=\n){_AGENT_LINE_OR_CALLER_TAG})?")


def name_words(name: Column) -> Column:
    """Tokenize a short name or label, omitting `LINE_END` tokens."""
    return array_remove(words(name), LINE_END)


def as_phrase(name: Column) -> Column:
    """Normalize a name for matching by joining its tokens with single spaces."""
    return array_join(name_words(name), " ")


def phrases(tokens: Column, n: int) -> Column:
    """Return the space-joined n-grams within each line, skipping any that contain a null token.

    Pass a plain column reference, because `tokens` is evaluated once per token.
    """

    def build_ngram(token: Column, index: Column) -> Column:
        parts = [token]
        for offset in range(1, n):
            parts += [lit(" "), get(tokens, index + offset)]
        return concat(*parts)

    return F.filter(
        transform(tokens, build_ngram), lambda ngram: ~ngram.contains(LINE_END)
    )


def sentences(text: Column) -> Column:
    """Split text into sentences at line breaks and after '.', '!' or '?' followed by a space."""
    return _trimmed_lines(regexp_replace(text, r"([.!?]) ", "$1\n"))


def turns(transcript: Column) -> Column:
    """Parse non-blank lines into structs of `speaker` (null if untagged) and `utterance`."""

    def parse_turn(line: Column) -> Column:
        def build_turn(speaker: str | None, tag_length: int) -> Column:
            return struct(
                lit(speaker).cast("string").alias("speaker"),
                strip_padding(substr(line, lit(tag_length + 1))).alias("utterance"),
            )

        return (
            when(line.rlike("^(?i:agent:)"), build_turn("agent", len("agent:")))
            .when(
                line.rlike("^(?i:customer:)"), build_turn("customer", len("customer:"))
            )
            .otherwise(build_turn(None, 0))
        )

    return transform(_trimmed_lines(transcript), parse_turn)


def _words(lines: Column, pattern: str) -> Column:
    matches = array_join(regexp_extract_all(lines, lit(pattern), 1), " ")
    return array_remove(split(lower(replace(matches, lit("’"), lit("'"))), " "), "")


def _trimmed_lines(text: Column) -> Column:
    lines = transform(split(text, "\n"), strip_padding)
    return array_remove(lines, "")
