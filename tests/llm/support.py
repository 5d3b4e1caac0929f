"""Synthetic inputs and naive reference implementations for the corpus tests."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2028or\x1cother\x85space",
    "ÉTÉ e\u0301te\u0301 \u0301 ΟΔΟΣ İstanbul 漢字 🙂🙂",
    "it's <|endoftext|> 12.5% #*$&|<> \x00",
    "a\r\na\r\na\n\n \n \na",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    _salt block bucket component count draw ids kept key language length name order own peer
    reference row score sections shard size start statistics stretch verdict weight words odd.name
""".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def reference_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Group near-duplicates by exact Jaccard similarity over all pairs that share a shingle."""
    shingles = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    )
    components = find_connected_components(texts, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    ]
