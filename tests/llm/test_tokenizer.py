"""Test the cached tokenizer and token counts against the ``tokenizers`` library."""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rxsieve.llm import queries
from rxsieve.llm.token_counts import LengthTable, count_tokens, build_length_table
from rxsieve.llm.tokenizer import SharedTokenizer, WorkerTokenizer, tokenizer_path
from tests.llm import corpus

BOTH_TOKENIZERS = pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
)


def _encode(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@BOTH_TOKENIZERS
def test_splitting_at_word_boundaries_preserves_token_ids(spark, library_ids, name):
    path = tokenizer_path(name)
    assert SharedTokenizer(spark, path).cuts_words
    small_cache_tokenizer = WorkerTokenizer(
        Path(path).read_text("utf-8"), cuts_words=True, cache_bytes=2_000
    )
    for batch in range(10):
        texts = [corpus.make_garbled_text(f"{batch}:{n}", n % 25) for n in range(1000)]
        assert _encode(small_cache_tokenizer, texts) == [
            library_ids(path, text) for text in texts
        ]
    assert _encode(small_cache_tokenizer, ["", ""]) == [[], []]


def test_uncached_words_are_concatenated_and_encoded_once(byte_bpe, library_ids):
    tokenizer = WorkerTokenizer(Path(byte_bpe).read_text("utf-8"), cuts_words=True)
    library = tokenizer.library
    text = "".join(f" word{number}é" for number in range(600))
    components = {
        "pre_tokenizer": library.pre_tokenizer,
        "normalizer": library.normalizer,
    }
    with patch.object(tokenizer, "library", wraps=library, **components) as spy:
        for _ in range(2):
            assert _encode(tokenizer, [text, text]) == [library_ids(byte_bpe, text)] * 2
    spy.encode.assert_not_called()
    assert (
        "".join(call.args[0][0] for call in spy.encode_batch_fast.call_args_list)
        == text
    )


def test_token_ids_match_reference_with_out_of_vocabulary_characters(
    byte_bpe, library_ids, tmp_path
):
    config = json.loads(Path(byte_bpe).read_text("utf-8")) | {"added_tokens": []}
    config["model"] |= {"vocab": {"Ġ": 0, "a": 1, "b": 2}, "merges": []}
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config))
    texts = [" axxb ba", " ba axxb b"]
    tokenizer = WorkerTokenizer(path.read_text(), cuts_words=True)
    assert _encode(tokenizer, texts) == [library_ids(str(path), text) for text in texts]


def test_unrecognized_tokenizer_config_disables_word_splitting(
    spark, byte_bpe, library_ids, tmp_path
):
    config = json.loads(Path(byte_bpe).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    tokenizer = SharedTokenizer(spark, str(path))
    assert not tokenizer.cuts_words
    assert _encode(tokenizer.local(), ["so,\nthere"]) == [
        library_ids(str(path), "so,\nthere")
    ]


def test_length_table_lookup_requires_exact_match():
    table = LengthTable.build(
        pa.array([b"x" * 15, b"x" * 16, b"a"]), np.array([3, 4, 1])
    )
    lookup_keys = pa.array(
        [b"a", b"a\0", b"x" * 15, b"x" * 16, b"x" * 14 + b"y", b"\0" * 20]
    )
    lengths, miss_indices = table.look_up(lookup_keys)
    assert miss_indices.tolist() == [1, 3, 4, 5]
    assert lengths[[0, 2]].tolist() == [1, 3]


def test_length_table_covers_most_pre_tokens(spark, byte_bpe):
    docs = corpus.create_df(
        spark, corpus.make_documents(corpus.prose(n, 500) for n in range(60))
    )
    tokenizer = SharedTokenizer(spark, byte_bpe)
    table = build_length_table(docs, tokenizer, entries=1000, sample_documents=40)
    pre_tokens, _ = tokenizer.local().split(pa.array([corpus.prose("unseen", 2000)]))
    assert 0 < len(table.look_up(pre_tokens)[1]) < 0.4 * len(pre_tokens)


@BOTH_TOKENIZERS
def test_edge_case_token_counts_match_reference(spark, library_ids, name):
    path = tokenizer_path(name)
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    assert Counter(
        map(tuple, count_tokens(docs, path, table_entries=200).collect())
    ) == Counter(
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(library_ids(path, row["text"])),
        )
        for row in rows
    )


def test_query_flags_texts_over_token_limit(spark, tmp_path):
    data_dir = corpus.write_documents(
        tmp_path, corpus.make_documents([" the" * 512, " the" * 513])
    )
    counts = queries.run_token_counts(spark, data_dir)
    assert sorted(counts.collect()) == [(0, 2048, 512, False), (1, 2052, 513, True)]
