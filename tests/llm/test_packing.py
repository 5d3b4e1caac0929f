"""Test that token IDs match the tokenizer library and that packing is lossless and space-efficient."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import queries, tokenizing
from earshot.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from earshot.llm.tokenizing import ID_TYPE, Encoder, load_encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import to_multiset, get_physical_plan


def assert_gapless(chunks, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(" \n\x0b\xa0\u0301'sAΣé.1~"), min_size=1)
)
def test_per_word_encoding_matches_reference_ids(vocabulary, ids_of, texts):
    encoded = load_encoder(vocabulary).encode(pa.array(texts, pa.string()), end_id=7)
    assert [ids.tolist() for ids in encoded] == [[*ids_of(text), 7] for text in texts]


def test_encodes_words_when_cache_limit_is_exceeded(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2_000)
    encoder = Encoder(Tokenizer.from_file(vocabulary))
    for num_words in (20, 3_000, 40):
        text = " ".join(generate_words(num_words, seed=1))
        assert encoder.encode(pa.array(["x", text]).slice(1), 0)[0].tolist() == [
            *ids_of(text),
            0,
        ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encoded = Encoder(tokenizer).encode(pa.array(EDGE_CASE_TEXTS), end_id=1)
    expected = [[*tokenizer.encode(text or "").ids, 1] for text in EDGE_CASE_TEXTS]
    assert [ids.tolist() for ids in encoded] == expected


def test_packer_selects_best_fit_and_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    placements = [packer.place(length) for length in (6, 7, 2, 5, 1, 10, 3)]
    # The length-5 item opens a third bin and closes bin 1, so the length-1 item cannot fill bin 1.
    assert placements == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (3, 0), (0, 7)]


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_lookup_matches_linear_scan_of_open_bins(open_bins):
    packer, free_spaces = BestFitPacker(100, open_bins), []
    for length in random.Random(open_bins).choices(range(1, 101), k=2_000):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        if best_fit < 100:
            free_spaces.remove(best_fit)
        if best_fit > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == open_bins :],
                best_fit - length,
            ]
        assert packer.place(length)[1] == 100 - best_fit
        assert packer.open == len(free_spaces) <= open_bins


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, vocabulary, ids_of
):
    long_text = " ".join(generate_words(30_000, seed=2))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "a " * 63, "a " * 64]),
        (3, "one"),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(make_documents_with_ids(spark, rows))
    chunks = pack_documents(
        documents, vocabulary, end_id=0, capacity=64, open_bins=2
    ).collect()

    expected = []
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for start in range(0, len(ids), 64):
            chunk_tokens = tuple(ids[start : start + 64])
            expected.append(
                (doc_id, start // 64, start, len(chunk_tokens), chunk_tokens)
            )
    actual = [
        (*chunk[:4], tuple(np.frombuffer(chunk.ids, ID_TYPE).tolist()))
        for chunk in chunks
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert_gapless(chunks, 64)


def test_assembled_sequences_contain_chunks_at_their_offsets(spark, vocabulary):
    texts = [
        " ".join(generate_words(num_words, seed=num_words)) for num_words in range(20)
    ]
    packed = pack_documents(
        make_documents(spark, texts), vocabulary, end_id=0, capacity=40
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert len(sequence.ids) == 4 * sequence.length
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_corpus_packing_is_near_optimal_without_shuffle(spark, medium_data):
    packed = queries.packed_sequences(spark, medium_data)
    assert "Exchange" not in get_physical_plan(packed)
    chunks = packed.collect()
    assert (
        assert_gapless(chunks, 2048)
        <= 1.005 * sum(chunk.length for chunk in chunks) / 2048 + 1
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary, end_id=0).isEmpty()
