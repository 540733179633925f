"""Tests for the Kneser-Ney character models and language identification on unseen texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsieve.llm import language_id, queries
from rxsieve.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, GramBatch
from rxsieve.llm.language_id import drop_rejected, identify_languages, train_identifier
from tests.compare import sorted_rows
from tests.llm import corpus

TRAINED_LANGUAGES = ("aa", "bb")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        corpus.make_document(n, corpus.prose(n, 3 + n % 90, language), language)
        for n in range(400)
        for language in TRAINED_LANGUAGES
    ]
    return train_identifier(
        corpus.create_df(spark, rows + rows[:1] * 400), texts_per_language=200
    )


def _reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = _reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    backoff_mass = discount * len(context_counts) * backoff_prob
    return (
        (max(counts[ngram] - discount, 0) + backoff_mass) / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_probabilities_match_reference_and_sum_to_one():
    train_chars = list(map(ord, corpus.prose(0, 60)))
    counts = Counter(zip(train_chars, train_chars[1:], train_chars[2:]))
    model = CharacterModel.fit(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )

    test_chars = list(map(ord, corpus.prose(1, 20) + corpus.prose(1, 20, "cc")))
    test_ngrams = list(zip(test_chars, test_chars[1:], test_chars[2:]))
    actual = GramBatch(np.array(test_ngrams, np.uint32)).probabilities(model)
    assert actual == pytest.approx(
        [_reference_probability(counts, ngram) for ngram in test_ngrams], rel=1e-5
    )
    for context in ("ka", "zz", "za"):
        ngrams = np.array(
            [[*map(ord, context), last] for last in range(ALPHABET_SIZE)], np.uint32
        )
        assert GramBatch(ngrams).probabilities(model).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_accepts_trained_languages_and_rejects_others(identifier):
    for language in corpus.SYLLABLES:
        texts = [corpus.prose(f"unseen {n}", 8 + n, language) for n in range(200)]
        predictions = identifier.judge(texts).to_pylist()
        assert {pred["rejected"] for pred in predictions} == {
            language not in TRAINED_LANGUAGES
        }
        predicted_langs = {pred["lang_pred"] for pred in predictions}
        assert (
            predicted_langs == {language}
            if language in TRAINED_LANGUAGES
            else predicted_langs <= set(TRAINED_LANGUAGES)
        )


def test_prediction_uses_full_text_regardless_of_chunking(identifier, monkeypatch):
    texts = [
        "",
        corpus.prose(0, 2_000) + " " + corpus.prose(0, 9_000, "bb"),
        "KARI-to!",
    ]
    batch_predictions = identifier.judge(texts).to_pylist()
    assert [pred["lang_pred"] for pred in batch_predictions] == ["und", "bb", "aa"]
    monkeypatch.setattr(language_id, "PORTION_BYTES", 999)
    for text, pred in zip([*texts[:2], "kari to"], batch_predictions):
        assert identifier.judge([text]).to_pylist() == [pytest.approx(pred)]


def test_each_edge_case_document_gets_one_prediction(spark, identifier):
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, corpus.make_edge_case_documents())
    )
    predictions = identify_languages(docs, identifier)
    assert sorted_rows(predictions, "doc_id") == sorted_rows(docs, "doc_id")
    assert predictions.filter(~F.col("score").between(0, 1)).isEmpty()
    assert sorted_rows(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score", "rejected"
    ) == [(doc_id, 0, True) for doc_id in (None, -(2**63), 1, 3, 2**63 - 1)]
    accepted_docs = drop_rejected(docs, identifier)
    assert accepted_docs.exceptAll(docs).isEmpty()
    assert [
        doc_id for (doc_id,) in sorted_rows(accepted_docs, "doc_id") if doc_id != 2
    ] == [None, 5, 5, 5, 7, 7]


@pytest.mark.parametrize(("label", "expected"), [(None, "und"), ("aa", "aa")])
def test_uncalibrated_identifier_rejects_only_texts_without_letters(
    spark, label, expected
):
    docs = corpus.create_df(
        spark,
        [corpus.make_document(1, "kari", label), corpus.make_document(2, "42", "bb")],
    )
    predictions = identify_languages(docs, train_identifier(docs))
    assert sorted_rows(predictions, "doc_id", "lang_pred", "rejected") == [
        (1, expected, False),
        (2, "und", True),
    ]


def test_query_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    rows = {row["doc_id"]: row for row in corpus.read_rows(medium_dir)}
    result = sorted(queries.run_language_id(spark, medium_dir).collect())
    held_out = [pred for pred in result if pred.held_out]
    accuracy = np.mean(
        [pred.lang_pred == rows[pred.doc_id]["lang"] for pred in held_out]
    )
    assert len(held_out) > len(rows) / 5 and accuracy >= 0.99
    assert np.mean([pred.score for pred in held_out]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([pred.rejected for pred in held_out]) < 0.01

    for pred in held_out:
        rows[pred.doc_id]["lang"] = "misleading"
    relabeled_result = queries.run_language_id(
        spark, corpus.write_documents(tmp_path, list(rows.values()))
    )
    assert list(map(tuple, sorted(relabeled_result.collect()))) == [
        pytest.approx(tuple(row)) for row in result
    ]
