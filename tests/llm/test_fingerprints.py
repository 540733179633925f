"""Tests that fingerprint collision rates match the weighted Jaccard similarity of the texts."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from rxsieve.llm.fingerprints import (
    SAMPLE_DIGITS,
    SAMPLES,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.compare import sorted_rows
from tests.llm import corpus


def _jaccard(left: str, right: str) -> float:
    left_weights, right_weights = (
        Counter(
            {word: 1 + math.log(n) for word, n in Counter(text.lower().split()).items()}
        )
        for text in (left, right)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def test_collision_rate_matches_weighted_jaccard(spark):
    shared_text = corpus.prose(0, 150)
    pairs = [
        ("a", "a " * 1000),
        ("a " * 3 + "b " * 400, "a " * 90 + "b " * 7 + "c"),
        ("a a b c", "B\tA\nd"),
        (
            f"{shared_text} {corpus.prose(1, 150)}",
            f"{shared_text} {corpus.prose(2, 40)}",
        ),
        (shared_text, f"{shared_text} " * 3),
        (shared_text, corpus.prose(0, 150, "dd")),
        (shared_text, " ".join(reversed(shared_text.upper().split()))),
    ]
    docs = corpus.create_df(
        spark, corpus.make_documents(text for pair in pairs for text in pair)
    )
    samples = 4096
    fingerprints = [
        value
        for _, value in sorted(fingerprint_documents(docs, samples=samples).collect())
    ]
    rates = [
        fingerprint_similarity(F.lit(left), F.lit(right))
        for left, right in zip(fingerprints[::2], fingerprints[1::2])
    ]
    for pair, rate in zip(pairs, spark.range(1).select(*rates).first()):
        expected = _jaccard(*pair)
        assert (
            abs(rate - expected)
            <= 4 * math.sqrt(abs(expected - expected**2) / samples) + 1e-9
        )


def test_fingerprint_depends_only_on_full_text(spark):
    rows = corpus.make_edge_case_documents()
    rows.append(
        corpus.make_document(8, f"{rows[-1]['text']} {corpus.prose(0, 9_000, 'bb')}")
    )
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    fingerprints = sorted_rows(fingerprint_documents(docs))
    assert [row[:1] for row in fingerprints] == sorted_rows(docs, "doc_id")
    assert all(
        re.fullmatch(f"[0-9a-f]{{{SAMPLES * SAMPLE_DIGITS}}}", value)
        for _, value in fingerprints
    )
    assert fingerprints == sorted_rows(
        fingerprint_documents(corpus.create_df(spark, rows[::-1], partitions=1))
    )

    by_id = dict(fingerprints)
    assert by_id[-(2**63)] == by_id[2**63 - 1] == by_id[1] != by_id[2]
    assert by_id[7] != by_id[8]


def test_plan_has_no_python_udfs_or_term_shuffles(spark, small_dir, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert not any("term" in exchange for exchange in re.findall("Exchange.*", plan))
