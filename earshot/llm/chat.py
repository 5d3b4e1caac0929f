"""Format conversations for training with any chat template, treated as a black box.

A template is an arbitrary function from messages to text. It is called on successive prefixes of
a conversation, and the text that each call appends to the previous output is that turn's span.
If the output does not start with the previous output, the template has rewritten earlier turns
(for example, by dropping their reasoning). This is reported to avoid an incorrect loss mask.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, call_function, col, lit

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.ordering import rank_within_groups
from earshot.cluster.storage import materialize
from earshot.llm.batches import (
    SLICE_BYTES,
    Batches,
    batch_from_rows,
    map_batches,
    slice_text_batches,
)

# Messages are dictionaries with "role" and "content" keys.
Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "turn_spans": _SPANS,
        "loss_spans": _SPANS,
        "rewritten_at": pa.int32(),
    }
)

# Sentinel for locating message content. Templates leave Unicode private-use characters unchanged.
_MARKER = "\ue000\uf8ff"


class Span(NamedTuple):
    """A zero-based, half-open range of code points in rendered text."""

    start: int
    end: int


class Rendering(NamedTuple):
    """A rendered conversation with its turn and loss spans; see `format_conversations`."""

    text: str
    turn_spans: list[Span] | None
    loss_spans: list[Span]
    rewritten_at: int | None


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Render each conversation's rows (`conv_id`, `turn`, `role`, `text`) as a single string.

    Returns `conv_id`, `part`, `n_turns`, `text`, `turn_spans` (each turn including template
    markup), `loss_spans` (the content of `loss_roles` messages, excluding markup), `rewritten_at`
    and `whole`. `rewritten_at` is the zero-based index of the first turn that changed previously
    rendered text. When it is set, `turn_spans` is null and the loss spans refer to the final text.

    Conversations longer than `max_turns` have `whole` set to false and are split into parts of
    `max_turns` turns plus a remainder. Parts are numbered from 0 and distributed across tasks
    regardless of how the turns are numbered.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept. A null
    role or text becomes an empty string, and text is never truncated. Rows with a null `conv_id`
    are dropped. Other columns are ignored, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("A part must hold at least one turn.")
    turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "cast(conv_id AS long)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )

    def render_parts(batches: Batches) -> Batches:
        rows, buffered_chars = [], 0
        for conv_id, part, messages in _parts(batches):
            rendering = render(template, messages, loss_roles)
            rows.append((conv_id, part, len(messages), *rendering))
            buffered_chars += len(rendering.text)
            if buffered_chars >= SLICE_BYTES:
                yield batch_from_rows(rows, _FORMATTED_SCHEMA)
                rows, buffered_chars = [], 0
        yield batch_from_rows(rows, _FORMATTED_SCHEMA)

    def format_turns(df: DataFrame, whole: bool) -> DataFrame:
        keys = ["conv_id", "part"]
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *_turn_order())
        inputs = sorted_df.select(*keys, "role", "text")
        return map_batches(inputs, render_parts, _FORMATTED_SCHEMA).withColumn(
            "whole", lit(whole)
        )

    short_df, long_df = _split_conversations(turns, max_turns)
    return format_turns(short_df, whole=True).union(format_turns(long_df, whole=False))


def render(
    template: Template,
    messages: Sequence[Message],
    loss_roles: Collection[str] = ("assistant",),
) -> Rendering:
    """Render successive prefixes of a conversation to compute its turn and loss spans."""
    loss_indices = [
        i for i, message in enumerate(messages) if message["role"] in loss_roles
    ]
    text, offsets, loss_spans = "", [0], []
    for index, message in enumerate(messages):
        prefix = messages[: index + 1]
        prefix_text = template(prefix)
        if not prefix_text.startswith(text):
            rendered = template(messages)
            loss_spans = [
                _find_content_span(template, messages, i, rendered)
                for i in loss_indices
            ]
            return Rendering(rendered, None, list(filter(None, loss_spans)), index)
        text = prefix_text
        offsets.append(len(text))
        if message["role"] in loss_roles:
            loss_spans.append(_find_content_span(template, prefix, index, text))
    turn_spans = [Span(*bounds) for bounds in pairwise(offsets)]
    return Rendering(text, turn_spans, list(filter(None, loss_spans)), None)


def _find_content_span(
    template: Template, messages: Sequence[Message], index: int, text: str
) -> Span | None:
    """Locate a message's content in the rendered text by substituting a marker for it.

    Returns None if the template omits or repeats the content, or if the surrounding text changes.
    """
    marker = _MARKER
    while marker in text:
        marker = f"{marker[0] * len(marker)}{marker}"
    marked = [
        *messages[:index],
        {**messages[index], "content": marker},
        *messages[index + 1 :],
    ]
    prefix, found, suffix = template(marked).partition(marker)
    context_matches = text.startswith(prefix) and text.endswith(suffix, len(prefix))
    return (
        Span(len(prefix), len(text) - len(suffix))
        if found and context_matches
        else None
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _split_conversations(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of short and long conversations separately, each with a `part` column."""
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.where(col("count") > max_turns).select("conv_id")
    )
    short_df = skew_aware_join(turns, long_ids, "conv_id", "left_anti")
    long_df = skew_aware_join(turns, long_ids, "conv_id", "left_semi")
    ranked_df = rank_within_groups(long_df, "conv_id", _turn_order(), "place")
    part = call_function("div", col("place") - 1, lit(max_turns))
    return short_df.withColumn("part", lit(0)), ranked_df.withColumn("part", part)


def _parts(batches: Batches) -> Iterator[tuple[int, int, list[Message]]]:
    """Group sorted rows by conversation and part, buffering only one part at a time."""
    slices = (
        batch.to_pydict().values() for batch in slice_text_batches(batches, "text")
    )
    rows = (row for columns in slices for row in zip(*columns, strict=True))
    for (conv_id, part), group in groupby(rows, key=lambda row: row[:2]):
        yield conv_id, part, [
            {"role": role, "content": text} for _, _, role, text in group
        ]
