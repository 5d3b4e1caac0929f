"""Turning texts into token ids inside tasks, with a vocabulary file of the `tokenizers` library."""

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earshot.llm.batches import split_words

# Token ids travel between operators as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The most that one Python worker spends on remembering words and their ids.
REMEMBERED_BYTES = 24 * 1024 * 1024

_WORDS_PER_CALL = 500
_SEPARATOR = "~"
_SPACING_PROBE = "  It's one\ttwo,  3 4\n\nÉ \u0301x .\r\n\x0b\x0c( new york ) "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> "Encoder":
    """The encoder of a file that every executor has at this path. A worker loads it once."""
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    Some tokenizers drop white space and never merge across it. For those, each distinct word is
    encoded once and looked up from then on, which is several times faster and changes no id.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = self._ignores_white_space()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @property
    def largest_id(self) -> int:
        """The highest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by `end_id`. A null text counts as empty."""
        if not self._by_word:
            return [
                np.array([*self._ids(t or ""), end_id], ID_TYPE)
                for t in texts.to_pylist()
            ]
        words, word_edges = split_words(texts)
        by_word = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        edges = by_word.offsets.to_numpy()[word_edges]
        ids = np.insert(by_word.values.to_numpy(), edges[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return [
            ids[first:last] for first, last in pairwise(edges + np.arange(len(edges)))
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ignores_white_space(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_SPACING_PROBE, *added])
        return self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Common words turn up early, so those are the ones kept."""
        # Hashing the batch's words and probing with the known ones keeps the hash table small.
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        places = np.full(len(words), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(places < 0)
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = (
            self._encode_words(new_words.slice(at, _WORDS_PER_CALL)) for at in starts
        )
        ids = pa.concat_arrays([self._known_ids, *encoded])
        places[places < 0] = np.arange(len(self._known_ids), len(ids))
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text, with a separator before and after each.

        Should a word give the separator's id as well, they are encoded one by one instead.
        """
        text = f" {_SEPARATOR} ".join(["", *words.to_pylist(), ""])
        (tokens,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(tokens.ids, np.uint32)
        separator = self._ids(_SEPARATOR)
        cuts = np.flatnonzero(np.isin(ids, separator))
        if len(separator) != 1 or len(cuts) != len(words) + 1:
            return pa.array(map(self._ids, words.to_pylist()), self._known_ids.type)
        edges = (cuts - np.arange(len(cuts))).astype(np.int32)
        return pa.ListArray.from_arrays(edges, np.delete(ids, cuts))
