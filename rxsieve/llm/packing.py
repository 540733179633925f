"""Pack documents into training sequences that each match a target mixture of sources.

Every source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996).
Each round gives all queues the same credit. A queue spends its credit on packets of a few tokens,
at a cost inversely proportional to its target share, and carries the remainder over as its deficit.
Each round emits one sequence's worth of tokens, and the output stream is split into sequences, so
only the last one needs padding.

The tokens emitted from each queue can be computed from the cumulative credit. Any task can
therefore resume the schedule, deficits included, at its own documents without shuffling token ids.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    run_start_mask,
    unpack,
)
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.tasks import Batches, split_batches, map_batches
from rxsieve.llm.tokenizer import ID_TYPE, TOKENIZE_BATCH_BYTES, SharedTokenizer
from rxsieve.scaling.joins import lookup_join
from rxsieve.scaling.ordered import with_group_windows, running_sum
from rxsieve.workspace import scratch_table

_CREDIT_RANGE = 1 << 60
_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Schedule:
    """A complete deficit round-robin schedule for queues with token counts ``totals``.

    The schedule is divided into phases, each ending when a queue is exhausted. Every round grants
    its phase's quantum of credit, sized so that the remaining queues fill one sequence.
    """

    packet_tokens: int
    totals: np.ndarray
    prices: np.ndarray
    phase_starts: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls,
        totals: Sequence[int],
        shares: Sequence[float],
        seq_len: int,
        packet_tokens: int,
    ) -> "Schedule":
        """Compute integer packet prices and quanta at the finest resolution 64 bits allow."""
        packets = [-(-total // packet_tokens) for total in totals]
        packets_per_round = seq_len / packet_tokens
        max_finish_time = max(
            ((n + packets_per_round) / share for n, share in zip(packets, shares)),
            default=1,
        )
        prices = [
            max(1, round(_CREDIT_RANGE / max_finish_time / share)) for share in shares
        ]

        credit, phase_starts, quanta = 0, [], []
        while active := [
            (n, price) for n, price in zip(packets, prices) if n * price > credit
        ]:
            quantum = math.ceil(
                packets_per_round / sum(1 / price for _, price in active)
            )
            phase_starts.append(credit)
            quanta.append(quantum)
            credit += (
                -(-(min(n * price for n, price in active) - credit) // quantum)
                * quantum
            )
        columns = (totals, prices, phase_starts, quanta)
        return cls(packet_tokens, *(np.array(column, np.int64) for column in columns))

    def positions(self, queues: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Map each token's offset in its queue to its position in the output stream."""
        required_credit = (queue_offsets // self.packet_tokens + 1) * self.prices[
            queues
        ]
        phase = np.searchsorted(self.phase_starts, required_credit) - 1
        quantum = self.quanta[phase]
        prior_credit = (
            required_credit
            - 1
            - (required_credit - 1 - self.phase_starts[phase]) % quantum
        )

        positions = queue_offsets.copy()
        for other_queue, (total, price) in enumerate(zip(self.totals, self.prices)):
            credit = prior_credit + quantum * (other_queue < queues)
            emitted_tokens = np.minimum(credit // price, total) * self.packet_tokens
            positions += np.minimum(emitted_tokens, total) * (other_queue != queues)
        return positions


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    seq_len: int,
    end_id: int,
    mixture: Mapping[str, float] | None = None,
    packet_tokens: int = 8,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id``, and split into pieces of ``seq_len``-token sequences.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` within the
    document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` packed as
    little-endian uint32. Every token is in exactly one piece; only the last sequence can be short.

    ``mixture`` maps sources to target token shares. Unlisted sources default to their share of the
    corpus, and shares are normalised to sum to 1. No tokens are dropped or duplicated: when a
    source is exhausted, its share is redistributed to the others. A sequence deviates from a target
    by at most a few packets. The listed sources and the ``max_queues`` largest unlisted ones get
    dedicated queues; the rest, too small to register in a single sequence, share an overflow queue.

    Null texts and sources are treated as "". Null ids and duplicate rows are packed like any other
    row, extra columns are ignored, and empty input produces no pieces. Input order is preserved
    within each queue.
    """
    mixture = dict(mixture or {})
    if min(seq_len, packet_tokens) < 1 or not all(
        0 < share < math.inf for share in mixture.values()
    ):
        raise ValueError(
            "length, packet_tokens and the shares of the mixture must be positive"
        )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)
    encoded = scratch_table(_encode_documents(docs, tokenizer, end_id))
    block_stats = scratch_table(
        encoded.groupBy("block", "source").agg(
            F.sum("doc_tokens").alias("tokens"), F.min("doc_id").alias("first_doc_id")
        )
    )
    sources, totals, shares = _plan_queues(block_stats, mixture, max_queues)
    schedule = Schedule.plan(totals, shares, seq_len, packet_tokens)

    def split_documents(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            ids, offsets = unpack(batch["ids"], tokenizer.narrow_id_type(end_id))
            yield _split_into_pieces(
                batch, ids.astype(ID_TYPE), offsets, schedule, seq_len
            )

    queue_offsets = scratch_table(_compute_queue_offsets(block_stats, sources))
    queued = lookup_join(encoded, queue_offsets, ["block", "source"], "inner")
    queued = queued.withColumn("place", F.col("stretch_start") + F.col("place"))
    return map_batches(
        queued.drop("block", "stretch_start"), split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Aggregate ``pieces`` into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    The packed ``ids`` of a short sequence are padded to ``seq_len``, unless its token count is a
    power of two.
    """
    n_tokens = F.col("n_tokens")
    pad_count = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(seq_len - n_tokens).cast("int")
    )
    padding = F.array_repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes()), pad_count)
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("piece_offsets"),
            F.aggregate(
                F.concat("pieces.ids", padding),
                F.lit(b""),
                lambda acc, x: F.concat(acc, x),
            ).alias("ids"),
        )
    )


def _encode_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int
) -> DataFrame:
    """Tokenize each document and record its token offset (``place``) within (block, source)."""

    def encode(batches: Batches) -> Batches:
        tokens_by_source = Counter()
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.encode_documents(batch["text"], end_id)
            source_offsets = []
            for source, n_tokens in zip(
                batch["source"].to_pylist(), np.diff(offsets).tolist()
            ):
                source_offsets.append(tokens_by_source[source])
                tokens_by_source[source] += n_tokens
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "doc_tokens": np.diff(offsets),
                    "block": np.full(len(batch), TaskContext.get().partitionId()),
                    "place": source_offsets,
                    "ids": pack(ids, offsets),
                }
            )

    source = F.coalesce(F.make_valid_utf8(F.col("source").cast("string")), F.lit(""))
    return map_batches(
        docs.select(doc_id(), source.alias("source"), document_text()),
        encode,
        "doc_id long, source string, doc_tokens long, block long, place long, ids binary",
    )


def _plan_queues(
    block_stats: DataFrame, mixture: Mapping[str, float], max_queues: int
) -> tuple[list[str], list[int], list[float]]:
    """Return the sources with dedicated queues, and every queue's token count and target share."""
    (corpus_tokens,) = block_stats.agg(F.zeroifnull(F.sum("tokens"))).first()
    dedicated = (
        block_stats.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .orderBy(F.col("source").isin(list(mixture)).desc(), F.desc("tokens"), "source")
        .take(len(mixture) + max_queues)
    )
    totals = [n_tokens for _, n_tokens in dedicated]
    shares = [
        mixture.get(source, n_tokens / corpus_tokens) for source, n_tokens in dedicated
    ]
    if overflow_tokens := corpus_tokens - sum(totals):
        totals.append(overflow_tokens)
        shares.append(overflow_tokens / corpus_tokens)
    return [source for source, _ in dedicated], totals, shares


def _compute_queue_offsets(block_stats: DataFrame, sources: list[str]) -> DataFrame:
    """Assign each (block, source) group a queue and a starting token offset within it."""
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    queue = F.when(source_position > 0, source_position - 1).otherwise(len(sources))
    running_totals = with_group_windows(
        block_stats.withColumn("queue", queue),
        ["queue"],
        ["first_doc_id", "block", "source"],
        {"through": running_sum(F.col("tokens"))},
    )
    start = F.col("through") - F.col("tokens")
    return running_totals.select(
        "block", "source", "queue", start.alias("stretch_start")
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    schedule: Schedule,
    seq_len: int,
) -> pa.RecordBatch:
    """Split documents at queue switches and sequence boundaries."""
    doc_starts = batch["place"].to_numpy()
    rows, queue_offsets = _split_at_multiples(
        doc_starts, np.diff(offsets), schedule.packet_tokens
    )
    positions = schedule.positions(batch["queue"].to_numpy()[rows], queue_offsets)

    # Merge a document's packets into one run where they are contiguous in the output.
    is_run_start = run_start_mask(rows) | run_start_mask(positions - queue_offsets)
    rows = rows[is_run_start]
    positions = positions[is_run_start]
    batch_offsets = offsets[rows] + queue_offsets[is_run_start] - doc_starts[rows]
    run_idx, piece_positions = _split_at_multiples(
        positions, np.diff(batch_offsets, append=len(ids)), seq_len
    )

    rows = rows[run_idx]
    boundaries = np.append(
        batch_offsets[run_idx] + piece_positions - positions[run_idx], len(ids)
    )
    documents = batch.select(["doc_id", "source", "doc_tokens"]).take(rows)
    return pa.record_batch(
        {
            **dict(zip(documents.column_names, documents.columns)),
            "start": boundaries[:-1] - offsets[rows],
            "length": np.diff(boundaries),
            "sequence_id": piece_positions // seq_len,
            "offset": piece_positions % seq_len,
            "ids": pack(ids, boundaries),
        }
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty intervals at multiples of ``step``.

    Returns each part's interval index and start position.
    """
    part_counts = (starts + lengths - 1) // step - starts // step + 1
    intervals = segment_ids(lengths_to_offsets(part_counts))
    return intervals, np.maximum(
        concat_ranges(starts // step, part_counts) * step, starts[intervals]
    )
