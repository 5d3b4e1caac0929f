"""Count tokens per field or section using character offsets from one encoding per document.

Encoding sections separately would change the tokens at each boundary, so section counts would not
sum to the document total. Instead, the full text is encoded once, token spans are interval-joined
to the sections, and an explicit allocation rule assigns tokens that cross a boundary.
"""

import base64
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_instr,
    reverse,
    sort_array,
    transform,
    when,
)
from tokenizers import Tokenizer

from earshot.llm.batches import Batches, map_batches, slice_text_batches
from earshot.llm.columns import with_struct_fields, let, record

# How to allocate a token that overlaps several sections: to the first, to the last, to the one with
# the largest character overlap (the first on a tie), or to all in proportion to their overlap.
ALLOCATION_RULES = ("first", "last", "majority", "proportional")

# Pre-tokenization pattern for byte-level BPE rank files. Whitespace is matched in chunks of 100,000
# characters because longer runs overflow the regex engine's stack.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

SECTION_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "document_tokens": pa.int64(),
        "section": pa.int32(),
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "tokens": pa.float64(),
        "crossing_tokens": pa.int64(),
    }
)

Spans = tuple[np.ndarray, np.ndarray]


def count_tokens(
    documents: DataFrame, sections: Column, tokenizer_path: str, rule: str = "majority"
) -> DataFrame:
    """Count the tokens in each section of each document.

    `sections` is an array of (name, start, end) with zero-based, end-exclusive code point offsets;
    see `split_into_sections` and `concat_fields`. `tokenizer_path` is a `tokenizers` file or a
    `.tiktoken` rank file available on every executor. `rule` is one of `ALLOCATION_RULES`.

    Returns one row per section: `doc_id`, `document_tokens`, `section` (its array index), `name`,
    `start`, `end`, `tokens` (allocated to it) and `crossing_tokens` (shared with another section).
    Tokens outside all sections go to an extra row with a null `section`, so `tokens` always sums to
    `document_tokens`. A document without sections has only that row.

    Null text is treated as empty. Sections are clipped to the text, and a null start or end
    defaults to that of the text. Overlapping characters belong to the section that starts first,
    with ties broken by array order. Duplicate rows are counted separately, other columns are
    ignored, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}, not {rule!r}.")

    def count_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "text"):
            yield _count_batch(batch, load_token_spans(tokenizer_path), rule)

    text = coalesce(col("text"), lit(""))
    prepared = documents.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        let(F.length(text), lambda length: _clip_sections(sections, length)).alias(
            "sections"
        ),
    )
    return map_batches(prepared, count_batches, SECTION_COUNTS_SCHEMA)


def split_into_sections(text: Column) -> Column:
    """Split text into `lead` (first sentence), `body` and `closing` (last sentence) sections.

    A sentence includes its trailing newline or the space after its final punctuation. The body
    and closing are empty when the text has too few sentences.
    """
    text = coalesce(text, lit(""))
    length = F.length(text)
    first_break = regexp_instr(text, lit(r"(?<=[.!?]) |\n"))
    last_break = regexp_instr(reverse(text), lit(r"(?<=\S)(?: (?=[.!?])|\n)"))

    def build_sections(breaks: Column) -> Column:
        lead_end = when(breaks[0] > 0, breaks[0]).otherwise(length)
        body_end = greatest(when(breaks[1] > 0, length - breaks[1] + 1), lead_end)
        return array(
            _section("lead", lit(0), lead_end),
            _section("body", lead_end, body_end),
            _section("closing", body_end, length),
        )

    return let(array(first_break, last_break), build_sections)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text` and add their spans as `sections`. Nulls count as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return with_struct_fields(
        df, record(text=concat_ws(separator, *values), sections=array(*sections))
    )


@lru_cache(maxsize=1)
def load_token_spans(path: str) -> Callable[[str], Spans]:
    """Return a function that maps text to token start and end offsets, in code points."""
    if path.endswith(".tiktoken"):
        return _byte_level_spans(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def get_spans(text: str) -> Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        # Some tokenizers trim a whitespace token to an empty span at its end offset.
        starts = np.maximum(np.minimum(starts, ends - 1), 0)
        return starts, np.maximum(ends, starts + 1)

    return get_spans


def allocate_tokens(
    token_spans: Spans, section_spans: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return allocated and crossing token counts per section, and the unassigned token count.

    Sections must be sorted and must not overlap.
    """
    (starts, ends), (section_starts, section_ends) = token_spans, section_spans
    first_section = np.searchsorted(section_ends, starts, side="right")
    candidate_counts = np.maximum(
        np.searchsorted(section_starts, ends) - first_section, 0
    )
    token_idx = np.repeat(np.arange(len(starts)), candidate_counts)
    section_idx = (
        np.arange(len(token_idx))
        + (first_section - np.cumsum(candidate_counts) + candidate_counts)[token_idx]
    )
    overlap = np.minimum(ends[token_idx], section_ends[section_idx])
    overlap -= np.maximum(starts[token_idx], section_starts[section_idx])
    token_idx, section_idx, overlap = (
        values[overlap > 0] for values in (token_idx, section_idx, overlap)
    )

    sections_per_token = np.bincount(token_idx, minlength=len(starts))
    is_crossing = sections_per_token[token_idx] > 1
    shares = np.ones(len(token_idx))
    if is_crossing.any():
        shares[is_crossing] = _compute_token_shares(
            token_idx[is_crossing], section_idx[is_crossing], overlap[is_crossing], rule
        )
    return (
        np.bincount(section_idx, shares, len(section_starts)),
        np.bincount(section_idx[is_crossing], minlength=len(section_starts)),
        len(starts) - np.count_nonzero(sections_per_token),
    )


def _compute_token_shares(
    token_idx: np.ndarray, section_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token allocated to each (token, section) pair."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    shares = np.zeros(len(token_idx))
    shares[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return shares


def _count_batch(
    batch: pa.RecordBatch, get_spans: Callable[[str], Spans], rule: str
) -> pa.RecordBatch:
    sections = batch["sections"].flatten()
    starts = sections.field("start").to_numpy()
    ends = sections.field("end").to_numpy()
    indices = sections.field("section").to_pylist()
    names = sections.field("name").to_pylist()
    offsets = np.cumsum(
        [0, *pc.list_value_length(batch["sections"]).fill_null(0).to_pylist()]
    )
    columns: list[list] = [[] for _ in SECTION_COUNTS_SCHEMA]

    def append_rows(*values: Sequence) -> None:
        for column, new_values in zip(columns, values, strict=True):
            column.extend(new_values)

    for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
        doc_slice = slice(offsets[row], offsets[row + 1])
        section_ends = np.maximum.accumulate(
            np.maximum(starts[doc_slice], ends[doc_slice])
        )
        section_starts = np.maximum(starts[doc_slice], np.append(0, section_ends)[:-1])
        token_spans = get_spans(batch["text"][row].as_py())
        token_counts, crossing_counts, num_unassigned = allocate_tokens(
            token_spans, (section_starts, section_ends), rule
        )
        num_tokens = len(token_spans[0])
        num_sections = len(section_ends)
        section_stats = (
            values.tolist()
            for values in (section_starts, section_ends, token_counts, crossing_counts)
        )
        append_rows(
            [doc_id] * num_sections,
            [num_tokens] * num_sections,
            indices[doc_slice],
            names[doc_slice],
            *section_stats,
        )
        if num_unassigned or not num_sections:
            append_rows(
                [doc_id],
                [num_tokens],
                [None],
                [None],
                [None],
                [None],
                [float(num_unassigned)],
                [0],
            )
    return pa.record_batch(columns, schema=SECTION_COUNTS_SCHEMA)


def _byte_level_spans(path: str) -> Callable[[str], Spans]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(path).stem,
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    size_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
    size_by_rank[list(ranks.values())] = [len(token) for token in ranks]

    def get_spans(text: str) -> Spans:
        sizes = size_by_rank[encoding.encode_to_numpy(text, disallowed_special=())]
        byte_ends = np.cumsum(sizes)
        # Every UTF-8 byte except a continuation byte (10xxxxxx) starts a character.
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[byte_ends - sizes] - 1, cumulative_chars[byte_ends - 1]

    return get_spans


def _section(name: str, start: Column, end: Column) -> Column:
    return record(name=lit(name), start=start, end=end)


def _clip_sections(sections: Column, length: Column) -> Column:
    """Clip sections to the text length and sort them by start offset."""

    def clamp(offset: Column, default: Column) -> Column:
        return greatest(least(coalesce(offset, default), length), lit(0)).cast("long")

    def clip(section: Column, index: Column) -> Column:
        return record(
            start=clamp(section["start"], lit(0)),
            section=index,
            end=clamp(section["end"], length),
            name=section["name"].cast("string"),
        )

    return sort_array(transform(sections, clip))
