"""Tests that BPE tree concatenation matches whole-text encoding for any split points."""

import hashlib
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxsieve.llm import queries
from rxsieve.llm.bpe import (
    TokenConcatenator,
    decode_ids,
    encode_texts,
    split_into_leaves,
)
from rxsieve.llm.tokenizer import WorkerTokenizer, tokenizer_path
from tests.llm import corpus


@pytest.fixture(scope="module")
def tokenizer(byte_bpe):
    return WorkerTokenizer(Path(byte_bpe).read_text("utf-8"), cuts_words=True)


def _random_string(seed, alphabet, length=1500):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize("leaf_chars", [7, 61, 400])
def test_concatenation_matches_whole_text_encoding(
    tokenizer, byte_bpe, library_ids, leaf_chars
):
    texts = [corpus.make_garbled_text(seed, 500) for seed in range(8)] + [
        corpus.prose(0, 300)
    ]
    texts += [
        unit * 701 for unit in ("a", "ab", "-", " ", "\n", "'s", "日", "<|endoftext|>")
    ]
    texts += [
        _random_string(1, alphabet)
        for alphabet in ("0123456789", "etaoin", "日本語の\N{FOX FACE}")
    ]
    concatenator = TokenConcatenator(tokenizer)
    for text in texts:
        leaves = [
            np.array(library_ids(byte_bpe, leaf))
            for leaf in split_into_leaves(text, leaf_chars)
        ]
        assert concatenator.tree(leaves).tolist() == library_ids(byte_bpe, text)


@pytest.mark.parametrize(
    ("left", "right", "grows"),
    [
        (corpus.prose(1, 900), corpus.prose(2, 900), False),
        ("a" * 4001, "a" * 4000, True),
    ],
    ids=["prose", "a run that the cut shifts"],
)
def test_window_grows_only_when_needed(
    tokenizer, byte_bpe, library_ids, left, right, grows
):
    spy = Mock(library=Mock(wraps=tokenizer.library), token_bytes=tokenizer.token_bytes)
    encoded_pair = (np.array(library_ids(byte_bpe, text)) for text in (left, right))
    assert TokenConcatenator(spy).pair(*encoded_pair).tolist() == library_ids(
        byte_bpe, left + right
    )
    assert (spy.library.encode.call_count > 1) == grows


def test_edge_case_documents_round_trip(spark, byte_bpe, library_ids):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    encoded = encode_texts(docs, byte_bpe, leaf_chars=500, round_trip=True)
    assert Counter(
        (i, tuple(ids), text) for i, ids, text in encoded.collect()
    ) == Counter(
        (row["doc_id"], tuple(library_ids(byte_bpe, row["text"])), row["text"] or "")
        for row in rows
    )


def test_decoding_arbitrary_ids_matches_library(spark, byte_bpe):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(120, 260), 50_256, 99_999], k=n) for n in range(40)]
    rows = [*enumerate(id_lists), (40, None), (41, [None, -1, 64])]
    decoded = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), byte_bpe
    )
    expected = Tokenizer.from_file(byte_bpe).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert sorted(decoded.collect()) == list(enumerate([*expected, "", "a"]))


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            corpus.create_df(spark, []), tokenizer_path(queries.WORD_TOKENIZER)
        )


def test_query_returns_hashes_of_ids_and_text(spark, medium_dir, byte_bpe, library_ids):
    def build_expected_row(row):
        ids = library_ids(byte_bpe, row["text"])
        texts = (",".join(map(str, ids)), row["text"])
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    result = queries.run_bpe_round_trip(spark, medium_dir)
    assert sorted(result.collect()) == sorted(
        map(build_expected_row, corpus.read_rows(medium_dir))
    )
