"""Test suffix order and substring deduplication against brute-force window sorting and counting."""

import hashlib
import random
import re
from collections import Counter
from unittest.mock import DEFAULT, patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxsieve.llm import queries, suffix_dedup
from rxsieve.llm.arrays import unpack
from rxsieve.llm.prefix_free import Parse, RollingHash, rank_suffixes, sort_windows
from rxsieve.llm.suffix_dedup import (
    remove_duplicate_substrings,
    strip_duplicate_passages,
)
from tests.compare import sorted_rows
from tests.llm import corpus


def _make_overlapping_texts(seed, count: int) -> list[str]:
    """Generate texts by concatenating shared substrings, periodic runs and random prose."""
    rng = random.Random(seed)
    shared = corpus.prose(seed, 120, "cc")

    def make_fragment() -> str:
        start = rng.randrange(len(shared))
        substring = shared[start : start + rng.randrange(600)]
        periodic_run = substring[: rng.randint(1, 12)] * rng.randrange(70)
        return rng.choice(
            [substring, periodic_run, corpus.prose(rng.random(), rng.randrange(30))]
        )

    return [
        "".join(make_fragment() for _ in range(rng.randrange(4))) for _ in range(count)
    ]


def _reference_dedup(rows: list[dict], length: int) -> list[tuple]:
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        hash(t[n : n + length]) for t in texts for n in range(len(t) - length + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                is_duplicate[start : start + length] = True
        spans = tuple(
            run.span() for run in re.finditer(b"\x01+", is_duplicate.tobytes())
        )
        deduped = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        expected.append((row["doc_id"], len(text), spans, deduped))
    return expected


def _count_result_rows(result) -> Counter:
    return Counter(
        (i, n, tuple(map(tuple, spans)), deduped)
        for i, n, spans, deduped in result.collect()
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 11, 1000])
def test_suffix_rank_equals_number_of_smaller_suffixes(depth):
    rng = random.Random(depth)
    texts = [bytes(rng.choices(b"\x00a\xff", [1, 9, 1], k=n % 40)) for n in range(70)]
    suffixes = [text[start:][:depth] for text in texts for start in range(len(text))]
    sorted_suffixes = sorted(suffixes)
    ranks = rank_suffixes(*unpack(pa.array(texts)), depth)
    assert ranks.tolist() == [sorted_suffixes.index(suffix) for suffix in suffixes]


@pytest.mark.parametrize("length", [1, 9, 40, 400])
@pytest.mark.parametrize("seed", range(5))
def test_sort_windows_matches_brute_force_order(seed, length):
    texts = [text.encode() for text in _make_overlapping_texts(seed, 40)]
    data, offsets = unpack(pa.array(texts))
    starts, equals_previous = sort_windows(data, offsets, length)
    windows = [data[start : start + length].tobytes() for start in starts]
    assert len(set(starts)) == len(starts)
    assert windows == sorted(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    assert equals_previous.tolist() == [False, *map(bytes.__eq__, windows, windows[1:])]


def test_repetitive_text_has_a_small_dictionary():
    data, offsets = unpack(
        pa.array([f"{n} {corpus.prose(0, 500)} {n}" for n in range(100)])
    )
    parse = Parse.of(RollingHash(data), offsets, 400)
    phrases = {
        data[start:end].tobytes() for start, end in zip(parse.starts, parse.ends)
    }
    assert sum(map(len, phrases)) < len(data) / 10


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 1 << 20), (400, 2_000), (25, 300)]
)
def test_removes_duplicate_substrings_and_preserves_unique_text(
    spark, length, bucket_bytes
):
    rows = corpus.make_documents(_make_overlapping_texts(length, 120))
    result = remove_duplicate_substrings(
        corpus.create_df(spark, rows), length, bucket_bytes
    )
    assert _count_result_rows(result) == Counter(_reference_dedup(rows, length))


def test_handles_edge_cases_and_min_length_boundary(spark):
    shared = corpus.prose("shared", 200)
    long_text = corpus.prose("own", 12_000)
    texts = [
        f"[{shared[:400]}]",
        f"({shared[:400]})",
        f"[{shared[500:899]}]",
        shared[500:899],
    ]
    texts += [
        shared[900:1100],
        shared[1100:1300],
        shared[900:1300],
        "x" * 400,
        "y" * 401,
    ]
    texts += [long_text, long_text[32_500:33_000]]
    rows = corpus.make_edge_case_documents() + [
        corpus.make_document(100 + n, t) for n, t in enumerate(texts)
    ]
    result = _count_result_rows(
        remove_duplicate_substrings(
            corpus.with_conflicting_columns(corpus.create_df(spark, rows))
        )
    )
    assert result == Counter(_reference_dedup(rows, 400))
    assert {i for i, _, spans, _ in result if spans} == {
        5,
        6,
        7,
        100,
        101,
        108,
        109,
        110,
    }


def test_splits_skewed_bucket_for_frequent_passage(spark, as_if_huge):
    passage = corpus.prose("hot", 80)
    rows = corpus.make_documents(
        corpus.prose(n, 40) + passage + corpus.prose(~n, 40) for n in range(150)
    )
    patcher = patch.object(
        suffix_dedup, "_repeats_by_digest", wraps=suffix_dedup._repeats_by_digest
    )
    bucket_sizes = []

    def record_bucket_sizes(excerpts, length):
        buckets = (
            excerpts.dropDuplicates(["digest"]).groupBy("anchor").agg(F.sum("size"))
        )
        bucket_sizes.extend(size for _, size in buckets.collect())
        return DEFAULT

    with patcher as spy:
        spy.side_effect = record_bucket_sizes
        result = remove_duplicate_substrings(
            corpus.create_df(spark, rows), bucket_bytes=5_000
        )
    assert 0 < max(bucket_sizes) <= 5_000
    assert _count_result_rows(result) == Counter(_reference_dedup(rows, 400))


def test_splitting_periodic_run_bucket_avoids_row_explosion(spark):
    rows = corpus.make_documents("once more again " * (40 + n) for n in range(100))
    row_counts = []

    def record_row_count(excerpts, length):
        row_counts.append(excerpts.count())
        return DEFAULT

    patcher = patch.object(
        suffix_dedup, "_repeats_by_digest", wraps=suffix_dedup._repeats_by_digest
    )
    with patcher as spy:
        spy.side_effect = record_row_count
        result = remove_duplicate_substrings(
            corpus.create_df(spark, rows), bucket_bytes=5_000
        )
    assert row_counts[0] < len(rows)
    assert _count_result_rows(result) == Counter(_reference_dedup(rows, 400))


def test_stripping_preserves_character_boundaries_and_schema(spark):
    # The characters adjacent to the passage share UTF-8 bytes: C3 A9, C2 A9 and C3 A8.
    passage = corpus.prose(0, 20)
    excluded = corpus.prose(1, 20).upper()
    texts = [
        f"1é{passage}é1",
        f"2©{passage}è2",
        passage,
        None,
        "",
        f"<{excluded}",
        f"{excluded}>",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, corpus.make_documents(texts))
    )
    stripped = strip_duplicate_passages(
        docs, 50, only=lambda text: text != F.upper(text)
    )
    assert stripped.dtypes == docs.dtypes
    assert sorted_rows(stripped, "doc_id", "text", "n_chars") == [
        (0, "11", 2),
        (1, "22", 2),
        *sorted_rows(docs.filter("doc_id > 2"), "doc_id", "text", "n_chars"),
    ]


def test_query_matches_reference_on_sample_data(spark, small_dir):
    assert sorted(queries.run_repeated_passages(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in _reference_dedup(
            corpus.read_rows(small_dir), 400
        )
    )
