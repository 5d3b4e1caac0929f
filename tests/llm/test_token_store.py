"""Token store round-trip and integrity tests. File corruption is simulated."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from earshot.llm import queries
from earshot.llm.token_store import StoreError, read_token_store, write_token_store
from earshot.llm.tokenizing import ID_TYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import to_multiset


def stored(spark, path, doc_ids=None) -> list[tuple]:
    rows = read_token_store(spark, str(path), doc_ids).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in rows
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_id_order_across_shards(
    spark, tmp_path, vocabulary, ids_of, corpus, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(50_000, 4)),
        *(row["text"] for row in corpus[:60]),
    ]
    rows = [(None, "no id"), *((i**3 - 50, text) for i, text in enumerate(texts))]
    rows.append(rows[-1])
    documents = with_conflicting_columns(
        make_documents_with_ids(spark, rows)
    ).repartition(5)
    path = tmp_path / "a store"
    write_token_store(documents, str(path), vocabulary, end_id, shard_documents=15)

    token_ids = [[*ids_of(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, token_ids[:-1]), initial=0)
    expected = list(
        zip([doc_id for doc_id, _ in rows], offsets, token_ids, strict=True)
    )
    assert stored(spark, path) == expected
    assert stored(spark, path, [-49, -42, 14, 26950, 5]) == [
        expected[n] for n in (2, 3, 5, 31)
    ]
    assert len(list(path.glob("data/*.bin"))) == 5


def test_shard_size_grows_to_respect_max_shards(spark, tmp_path, vocabulary, ids_of):
    texts = generate_words(200, seed=5)
    path = tmp_path / "store"
    documents = make_documents(spark, texts)
    write_token_store(
        documents, str(path), vocabulary, 2, shard_documents=2, max_shards=3
    )
    assert [ids for _, _, ids in stored(spark, path)] == [
        [*ids_of(text), 2] for text in texts
    ]
    assert len(list(path.glob("data/*.bin"))) == 3


def test_dictionary_improves_compression_of_short_documents(
    spark, tmp_path, vocabulary, corpus
):
    documents = make_documents(spark, [row["text"][:300] for row in corpus])
    sizes = []
    for limit in (0, 16_384):
        write_token_store(
            documents, f"{tmp_path}/{limit}", vocabulary, 2, dictionary_bytes=limit
        )
        sizes.append(
            sum(file.stat().st_size for file in tmp_path.glob(f"{limit}/data/*.bin"))
        )
    assert sizes[1] < 0.85 * sizes[0]


def test_single_zstd_frame_is_readable_without_spark(
    spark, tmp_path, vocabulary, ids_of, corpus
):
    texts = [row["text"] for row in corpus[:40]]
    path = tmp_path / "store"
    write_token_store(make_documents(spark, texts), str(path), vocabulary, 2)
    (entry,) = pq.read_table(path / "index", filters=[("doc_id", "=", 17)]).to_pylist()
    frame = (path / entry["file"]).read_bytes()[entry["offset"] :][: entry["size"]]
    dictionary = zstandard.ZstdCompressionDict((path / "dictionary").read_bytes())
    decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == [*ids_of(texts[17]), 2]


def test_detects_corruption_and_ignores_orphan_files(spark, tmp_path, vocabulary):
    path = tmp_path / "store"
    write_token_store(make_documents(spark, ["some words"]), str(path), vocabulary, 2)
    (shard_path,) = path.glob("data/*.bin")
    (path / "data" / "00000000-999999.bin").write_bytes(b"from a lost executor")
    assert len(stored(spark, path)) == 1

    original = shard_path.read_bytes()
    corruption_cases = {
        b"x" + original[1:]: "not written",
        original[:-4] + b"oops": "checksum",
    }
    for corrupted, expected_error in corruption_cases.items():
        shard_path.write_bytes(corrupted)
        with pytest.raises(PythonException, match=expected_error):
            stored(spark, path)
    (path / "dictionary").write_bytes(b"another")
    with pytest.raises(StoreError):
        stored(spark, path)


@pytest.mark.parametrize("texts", [[], [None] * 2_000, ["the same words " * 20] * 500])
def test_degenerate_corpora_round_trip(spark, tmp_path, vocabulary, ids_of, texts):
    write_token_store(make_documents(spark, texts), f"{tmp_path}/store", vocabulary, 2)
    actual = [ids for _, _, ids in stored(spark, tmp_path / "store")]
    assert actual == [[*ids_of(text), 2] for text in texts]


def test_write_fails_if_directory_exists(spark, tmp_path, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, ["a"]), str(tmp_path), vocabulary, 2)


def test_stored_token_ids_reports_offsets_counts_and_checksums(
    spark, medium_data, corpus, ids_of
):
    expected, offset = [], 0
    for row in sorted(corpus, key=lambda row: row["doc_id"]):
        token_ids = np.array([*ids_of(row["text"]), 2], ID_TYPE)
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(queries.stored_token_ids(spark, medium_data)) == to_multiset(
        expected
    )
