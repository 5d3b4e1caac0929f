"""Tokenize a natural-language question into keywords from the business vocabulary."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from earshot.schemas import LOYALTY_TIERS, REGIONS
from earshot.semantic.model import DIMENSIONS, METRICS
from earshot.semantic.spoken_periods import PERIOD_PATTERN, parse_period

# Metric and dimension synonyms in addition to those declared in the semantic model.
TERM_SYNONYMS = {
    "total_calls": ("call volume",),
    "avg_sentiment": ("customer sentiment", "satisfaction"),
    "negative_call_count": ("negative", "complain", "complained", "complaining"),
    "positive_call_count": ("positive",),
    "total_spend": ("spend", "spending", "spent"),
    "avg_total_spend": (
        "average spending",
        "spend per customer",
        "average spend per customer",
    ),
    "avg_transactions": (
        "purchases per customer",
        "transactions per customer",
        "average purchases",
        "average transactions",
        "average number of purchases per customer",
        "average number of transactions per customer",
    ),
    "customer_name": ("who", "members"),
    "call_date": ("day", "daily"),
}
# Phrases keyed by (role, meaning). Filler words do not affect the result.
ROLE_WORDS = {
    ("order", "ascending"): ("lowest", "least", "fewest", "bottom"),
    ("order", "descending"): ("highest", "most", "top", "commonest"),
    ("order", "worst"): ("worst",),
    ("order", "best"): ("best",),
    ("count", True): ("how many", "number of", "count of"),
    ("calls", True): ("calls",),
    ("share", True): ("share", "percentage", "percent", "proportion"),
    ("summary", True): ("summarize", "summarise", "summary"),
    ("and", True): ("and",),
    ("or", True): ("or",),
    ("unknown", "per call"): ("per call",),
    ("filler", True): (
        *"""
        a about across all altogether among an are by called came come common did different do does
        during each for frequent from get give had has have how in is list made make me much name of
        on our overall per please s show take tell the there to total us was we were what where
        which with
        """.split(),
        "break down",
        "did people",
        "do people",
        "fell under",
        "over the",
        "taken together",
    ),
}
NUMBER_WORDS = "one two three four five six seven eight nine ten".split()

_MENTION_PATTERN = re.compile(
    r'(?:that )?\bmention(?:s|ed|ing)? (?:an? |the )?(?:"([^"]+)"|(\w+))'
)


class Keyword(NamedTuple):
    """A token parsed from a question, with its role and resolved value."""

    role: str
    meaning: object


def extract_keywords(question: str, categories: Sequence[str]) -> Iterator[Keyword]:
    """Yield mentions, then periods, then the remaining keywords by left-to-right longest match."""
    question = " ".join(question.lower().split())
    yield from (
        Keyword("mention", match[1] or match[2])
        for match in _MENTION_PATTERN.finditer(question)
    )
    question = _MENTION_PATTERN.sub(" ", question)
    yield from (
        Keyword("period", parse_period(match))
        for match in PERIOD_PATTERN.finditer(question)
    )

    phrase_lookup = _build_phrase_lookup(categories)
    words = _words(PERIOD_PATTERN.sub(" ", question))
    known_stems = {stem for phrase in phrase_lookup for stem in phrase}
    stems = tuple(
        _correct_transposition(_singularize(word), known_stems) for word in words
    )
    start = 0
    while start < len(stems):
        match_ends = (
            end
            for end in range(len(stems), start, -1)
            if stems[start:end] in phrase_lookup
        )
        end, word = next(match_ends, start + 1), words[start]
        fallback = (
            Keyword("number", int(word))
            if word.isdecimal()
            else Keyword("unknown", word)
        )
        yield phrase_lookup.get(stems[start:end], fallback)
        start = end


def _build_phrase_lookup(categories: Sequence[str]) -> dict[tuple[str, ...], Keyword]:
    """Map each stemmed phrase to its keyword. The first entry takes precedence on duplicates."""
    dimension_values = {
        "region": REGIONS,
        "loyalty_tier": LOYALTY_TIERS,
        "overall_sentiment": ("neutral", "mixed"),
        "sentiment_trend": ("TRENDING UP", "TRENDING DOWN", "STABLE"),
        "call_category": categories,
    }
    entries = [
        *(
            ((role, term.name), [*term.spellings, *TERM_SYNONYMS.get(term.name, ())])
            for role, terms in (("metric", METRICS), ("dimension", DIMENSIONS))
            for term in terms
        ),
        *ROLE_WORDS.items(),
        *(
            (("number", number), [word])
            for number, word in enumerate(NUMBER_WORDS, start=1)
        ),
        *(
            (("value", (dimension, value)), [value, *value.split(" or ")])
            for dimension, values in dimension_values.items()
            for value in values
        ),
    ]
    phrase_lookup: dict[tuple[str, ...], Keyword] = {}
    for keyword, phrases in entries:
        for phrase in phrases:
            phrase_lookup.setdefault(
                tuple(map(_singularize, _words(phrase))), Keyword(*keyword)
            )
    return phrase_lookup


def _words(phrase: str) -> list[str]:
    return re.findall(r"[^\W_]+", phrase.lower())


def _singularize(word: str) -> str:
    return re.sub("ies$", "y", word).removesuffix("s")


def _correct_transposition(stem: str, known_stems: set[str]) -> str:
    """Fix an adjacent-letter transposition (the most common typo) if that yields a known stem."""
    transpositions = (
        stem[:i] + stem[i + 1] + stem[i] + stem[i + 2 :]
        for i in range(1, len(stem) - 1)
    )
    return next(
        (
            candidate
            for candidate in (stem, *transpositions)
            if candidate in known_stems
        ),
        stem,
    )
