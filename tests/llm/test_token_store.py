"""Round-trip tests for Elias-Fano encoding and the token store."""

import io
import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxsieve.llm import queries
from rxsieve.llm.elias_fano import EliasFano
from rxsieve.llm.token_store import Shard, read_token_store, write_token_store
from rxsieve.llm.tokenizer import tokenizer_path
from tests.llm import corpus


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 90))
def test_elias_fano_round_trips_sorted_integers(values, copies):
    values = sorted(values * copies)
    encoded = EliasFano.encode(np.array(values, np.uint64))
    deserialized = EliasFano.read(io.BytesIO(encoded.to_bytes()))
    assert deserialized.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_encoded_offset_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 700, 100_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < math.log2(700) + 2.2


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take([2])


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, byte_bpe, library_ids, end_id, id_type
):
    rows = corpus.make_edge_case_documents() + [
        corpus.make_document(9 + n, corpus.prose(n, n)) for n in range(99)
    ]
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    store = tmp_path / "a store"
    manifest = write_token_store(docs, str(store), byte_bpe, end_id, shard_tokens=5_000)
    (store / "shards" / "000000-0000-lost.ids").write_bytes(b"left by a task that died")

    stored_rows = read_token_store(spark, str(store)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored_rows
    ) == Counter(
        (row["doc_id"], *library_ids(byte_bpe, row["text"]), end_id) for row in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    shard_names = [entry.shard for entry in manifest.orderBy("start").collect()]
    ids_on_disk = np.concatenate(
        [np.fromfile(f"{store}/shards/{name}.ids", id_type) for name in shard_names]
    )
    assert len(shard_names) > 3
    assert ids_on_disk.astype("<u4").tobytes() == b"".join(
        row.ids for row in stored_rows
    )
    last_shard = Shard(str(store), shard_names[-1])
    assert last_shard.token_ids(len(last_shard) - 1, len(last_shard)).tolist() == [
        end_id
    ]


def test_write_rejects_non_empty_directory(spark, tmp_path, byte_bpe):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        write_token_store(corpus.create_df(spark, []), str(tmp_path), byte_bpe, 1)


def test_query_returns_offsets_token_counts_and_checksums(
    spark, small_dir, library_ids
):
    expected, start = [], 0
    for row in sorted(corpus.read_rows(small_dir), key=lambda row: row["doc_id"]):
        ids = [*library_ids(tokenizer_path(queries.WORD_TOKENIZER), row["text"]), 1]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(queries.run_token_store(spark, small_dir).collect()) == expected
