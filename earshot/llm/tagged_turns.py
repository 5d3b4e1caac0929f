"""A chat template that round-trips losslessly, and an audit that parses its output.

A turn is `<turn>`, the role, a newline, the content, `</turn>` and a newline. If the content
contains one of these tags, its `<` is escaped as `&lt;`, so content cannot open or close a turn.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.batches import (
    Batches,
    batch_from_rows,
    map_batches,
    slice_text_batches,
)
from earshot.llm.chat import Message

_ENTITIES = {"&": "&amp;", "<": "&lt;", "\n": "&#10;"}
_CHARACTERS = {entity: character for character, entity in _ENTITIES.items()}
_ESCAPE_PATTERN = re.compile(r"&(?=amp;|lt;|#10;)|<(?=/?turn>)")
_ENTITY_PATTERN = re.compile("|".join(_CHARACTERS))
_TURN_PATTERN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_DIGESTS_PER_BATCH = 4096


def tagged_template(messages: Sequence[Message]) -> str:
    """Render messages as tagged turns."""
    return "".join(
        f"<turn>{_escape_role(message['role'])}\n{escape(message['content'])}</turn>\n"
        for message in messages
    )


def parse_turns(text: str) -> list[Message]:
    """Parse the output of `tagged_template` back into messages."""
    turns = _TURN_PATTERN.findall(text)
    return [
        {"role": unescape(role), "content": unescape(content)}
        for role, content in turns
    ]


def escape(text: str) -> str:
    """Escape turn tags and existing escape sequences, leaving all other text unchanged."""
    if "<" not in text and "&" not in text:
        return text
    return _ESCAPE_PATTERN.sub(lambda match: _ENTITIES[match[0]], text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ENTITY_PATTERN.sub(lambda match: _CHARACTERS[match[0]], text)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute conversation digests from tagged text and loss spans, to reconcile with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role, newline, content and
    newline), the `loss_chars` and `loss_sha256` of the unescaped text under the loss mask,
    `formatted_chars` and `rewrites_history`. Unsplit conversations need no shuffle. SHA-256 must
    be computed sequentially, so all parts of a split conversation are streamed through one task.
    """

    def digest_batches(batches: Batches) -> Batches:
        parts = (
            row
            for batch in slice_text_batches(batches, "text")
            for row in batch.to_pylist()
        )
        conversations = groupby(parts, key=lambda part: part["conv_id"])
        digests = (
            (conv_id, *_compute_digest(conv_parts))
            for conv_id, conv_parts in conversations
        )
        while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield batch_from_rows(batch_rows, _DIGEST_SCHEMA)

    required_cols = ["conv_id", "text", "loss_spans", "rewritten_at"]
    split_parts = formatted.where("NOT whole").repartition("conv_id")
    split_parts = split_parts.sortWithinPartitions("conv_id", "part")
    whole_digests, split_digests = (
        map_batches(df.select(*required_cols), digest_batches, _DIGEST_SCHEMA)
        for df in (formatted.where("whole"), split_parts)
    )
    return whole_digests.union(split_digests)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", _ENTITIES["\n"])


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int, bool]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for message in parse_turns(part["text"]):
            turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewritten_at"] is not None
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
