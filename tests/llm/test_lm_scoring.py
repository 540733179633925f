"""Tests that the language model is normalized, learns from context and uses exact token counts."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from rxsieve.llm import queries
from rxsieve.llm.lm_scoring import score_texts, split_tokens, train_language_model
from rxsieve.llm.maxent import SYMBOLS, MaxEntModel, context_hashes
from tests.compare import sorted_rows
from tests.llm import corpus


def _tokens(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), ""]


def _reference_scores(train_rows: list[dict], eval_rows: list[dict]) -> list[tuple]:
    token_counts = Counter(
        token for row in train_rows for token in _tokens(row["text"])
    )
    total = token_counts.total() + len(token_counts) + 1
    scores = []
    for row in eval_rows:
        counts = [token_counts[token] for token in _tokens(row["text"])]
        base_score = sum(log10((count + 1) / total) for count in counts)
        scores.append(
            (
                row["doc_id"],
                len(counts),
                np.count_nonzero(counts),
                pytest.approx(base_score),
            )
        )
    return sorted(scores, key=lambda row: (row[0] is not None, *row[:3]))


def test_tokenization_matches_reference():
    texts = [corpus.make_garbled_text(n, n % 30) for n in range(500)]
    tokens, offsets = split_tokens(pa.array(texts))
    actual = [tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(_tokens, texts))


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(0)
    symbol_counts = np.pad(rng.integers(1, 99, 700), (0, SYMBOLS - 700))
    model = MaxEntModel.untrained(symbol_counts)
    all_symbols = np.arange(700)
    sequence = np.tile([5, 600, 77], 3_000)
    contexts = context_hashes(sequence, np.array([0, len(sequence)]))
    context_after_five = np.repeat(contexts[:, [4]], 700, axis=1)
    assert 10 ** model.scorer()(context_after_five, all_symbols) == pytest.approx(
        symbol_counts[:700] / symbol_counts.sum(), rel=1e-5
    )
    model.learn(contexts, sequence, rate=0.3)
    trained_probs = 10 ** model.scorer()(context_after_five, all_symbols)
    assert (
        trained_probs.sum() == pytest.approx(1, abs=1e-5) and trained_probs[600] > 0.9
    )


def test_learns_word_order_and_skip_grams_across_partitions(spark):
    def make_text(seed, shift=0):
        rng = random.Random(seed)
        pair_ids = [rng.randrange(8) for _ in range(50)]
        return " ".join(
            f"open{n} any{rng.randrange(300)} close{(n + shift) % 8}" for n in pair_ids
        )

    model = train_language_model(
        corpus.create_df(spark, corpus.make_documents(map(make_text, range(300))), 4)
    )
    valid_text = make_text("unseen")
    variants = [
        valid_text,
        make_text("unseen", shift=1),
        " ".join(sorted(valid_text.split())),
    ]
    scores = sorted(
        score_texts(
            corpus.create_df(spark, corpus.make_documents(variants)), model
        ).collect()
    )
    assert scores[0].score > scores[0].base_score + 80
    assert scores[0].score > scores[1].score + 40 > scores[2].score + 80
    assert scores[0].base_score == pytest.approx(scores[2].base_score)


def test_edge_case_counts_are_exact_regardless_of_broadcast_size(spark):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    model = train_language_model(docs.filter("doc_id IS DISTINCT FROM 7"))
    scores = sorted_rows(score_texts(docs, model))
    assert [row[:4] for row in scores] == _reference_scores(rows[:-2], rows)
    assert all(-np.inf < row[4] < 0 for row in scores)
    small_broadcast_scores = score_texts(
        docs, replace(model, commonest=model.commonest[:3])
    )
    assert sorted_rows(small_broadcast_scores) == list(map(pytest.approx, scores))


def test_empty_training_set_gives_zero_log_probability(spark):
    model = train_language_model(corpus.create_df(spark, []))
    scores = score_texts(
        corpus.create_df(spark, corpus.make_documents(["two words"])), model
    )
    assert sorted_rows(scores) == [(0, 3, 0, 0, 0)]


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = corpus.read_rows(medium_dir)
    train_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2
    ]
    result = queries.run_lm_scores(spark, medium_dir)
    actual = sorted_rows(result, "doc_id", "n_tokens", "n_known", "base_score")
    assert actual == _reference_scores(train_rows, rows)

    held_out = result.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert held_out[0].train_tokens == sum(
        len(_tokens(row["text"])) for row in train_rows
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.95
