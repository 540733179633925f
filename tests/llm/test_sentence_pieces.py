"""Test that token IDs and counts match the SentencePiece library's output on unsplit texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rxsieve.llm.bpe import encode_texts
from rxsieve.llm.token_counts import count_tokens
from rxsieve.llm.tokenizer import (
    SentencePieceTokenizer,
    SharedTokenizer,
    tokenizer_path,
)
from tests.compare import sorted_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.mark.parametrize("cuts_words", [True, False])
def test_token_ids_match_reference_under_cache_eviction(model_file, cuts_words):
    reference = SentencePieceProcessor(model_file=model_file)
    tokenizer = SentencePieceTokenizer(
        Path(model_file).read_bytes(), cuts_words, cache_bytes=5_000
    )
    texts = [corpus.make_garbled_text(n, n % 40) for n in range(2_000)] + [
        corpus.prose(0, 500, "cc")
    ]
    metaspace_texts = [
        text.replace("7", "\N{LOWER ONE EIGHTH BLOCK}") for text in texts
    ]
    for batch in (texts, metaspace_texts, texts[:1], texts[:1]):
        ids, offsets = tokenizer.encode(pa.array(batch))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference.encode(batch)


def test_edge_case_token_counts_match_reference_with_word_splitting(spark, model_file):
    assert SharedTokenizer(spark, model_file).cuts_words
    reference = SentencePieceProcessor(model_file=model_file)
    rows = corpus.make_edge_case_documents()
    expected = [
        dict(id=row["doc_id"], n=len(reference.encode(row["text"] or "")))
        for row in rows
    ]
    counts = count_tokens(corpus.create_df(spark, rows), model_file)
    assert sorted_rows(counts, "doc_id", "n_tokens") == sorted_rows(
        pa.Table.from_pylist(expected)
    )


def test_encode_texts_rejects_sentencepiece_model(spark, model_file):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(corpus.create_df(spark, []), model_file)
