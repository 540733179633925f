"""Tests that packing preserves all tokens, fills every sequence and matches deficit round-robin."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rxsieve.llm import queries
from rxsieve.llm.packing import Schedule, assemble_sequences, pack_documents
from tests.llm import corpus


def _reference_deficit_round_robin(schedule: Schedule) -> list[tuple[int, int]]:
    """Simulate deficit round-robin and return each token's (queue, offset) in the order served."""
    queues = range(len(schedule.totals))
    served = []
    offsets = [0 for _ in queues]
    deficits = [0 for _ in queues]
    credit = 0
    while len(served) < schedule.totals.sum():
        quantum = int(schedule.quanta[schedule.phase_starts <= credit][-1])
        credit += quantum
        for queue, total, cost in zip(
            queues, schedule.totals, schedule.prices.tolist()
        ):
            deficits[queue] += quantum
            while deficits[queue] >= cost and offsets[queue] < total:
                end = min(offsets[queue] + schedule.packet_tokens, total)
                served += [(queue, offset) for offset in range(offsets[queue], end)]
                offsets[queue], deficits[queue] = end, deficits[queue] - cost
    return served


@pytest.mark.parametrize("seed", range(30))
def test_closed_form_schedule_matches_reference(seed):
    rng = random.Random(seed)
    totals = [rng.choice([1, 7, 300, 2500]) for _ in range(rng.randint(1, 6))]
    weights = [rng.choice([1e-6, 0.1, 0.33, 1, 5]) for _ in totals]
    schedule = Schedule.plan(
        totals, weights, rng.choice([5, 64]), rng.choice([1, 3, 8])
    )
    queues, offsets = np.array(_reference_deficit_round_robin(schedule)).T
    assert schedule.positions(queues, offsets).tolist() == list(range(sum(totals)))


def _assert_gapless(segments, sequence_length):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


@pytest.mark.parametrize("max_queues", [1, 64])
def test_packs_each_edge_case_token_exactly_once(
    spark, request, byte_bpe, library_ids, max_queues
):
    rows = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    if max_queues == 1:
        request.getfixturevalue("as_if_huge")
    segments = pack_documents(docs, byte_bpe, 100, 0, max_queues=max_queues).collect()
    _assert_gapless(segments, 100)
    packed = Counter(
        (segment.doc_id, segment.doc_tokens, offset, token)
        for segment in segments
        for offset, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    encoded = [
        (row["doc_id"], [*library_ids(byte_bpe, row["text"]), 0]) for row in rows
    ]
    assert packed == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_sequences_follow_mixture_weights_until_source_is_exhausted(spark, byte_bpe):
    sources = ["hot"] * 60 + ["books"] * 30 + ["code"] * 10
    rows = [
        corpus.make_document(n, " the" * 499, source=name)
        for n, name in enumerate(sources)
    ]
    mixture = {"hot": 0.5, "books": 0.3, "code": 0.2}
    docs = corpus.create_df(spark, rows, partitions=7)
    token_counts = defaultdict(Counter)
    for segment in pack_documents(
        docs, byte_bpe, 256, 0, mixture, packet_tokens=1
    ).collect():
        token_counts[segment.sequence_id][segment.source] += segment.length

    num_code_sequences = int(10 * 500 / 0.2 / 256)
    for source, weight in mixture.items():
        deficits = np.cumsum(
            [256 * weight - token_counts[n][source] for n in range(num_code_sequences)]
        )
        assert np.abs(deficits).max() <= 3
    assert token_counts[num_code_sequences + 5] == pytest.approx(
        {"hot": 160, "books": 96}, abs=2
    )
    assert token_counts[len(token_counts) - 2] == {"hot": 256}


@pytest.mark.parametrize(
    ("words", "tail"), [(10, [262, 262, 0, 9, 9, 9, 9, 9]), (9, [262, 0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, byte_bpe, words, tail):
    segments = pack_documents(
        corpus.create_df(spark, corpus.make_documents([" the" * words])), byte_bpe, 8, 0
    )
    sequences = sorted(assemble_sequences(segments, 8, pad_id=9).collect())
    assert [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences] == [
        [262] * 8,
        tail,
    ]


def test_rejects_zero_mixture_weight(spark, byte_bpe):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(corpus.create_df(spark, []), byte_bpe, 8, 0, {"web": 0})


def test_query_returns_checksum_per_segment(spark, small_dir, byte_bpe, library_ids):
    rows = corpus.read_rows(small_dir)
    ids = {
        row["doc_id"]: np.array([*library_ids(byte_bpe, row["text"]), 0], "<u4")
        for row in rows
    }
    segments = queries.run_mixture_packing(spark, small_dir).collect()
    _assert_gapless(segments, 1024)
    assert sum(segment.length for segment in segments) == sum(map(len, ids.values()))
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
