"""Text scoring with a maximum-entropy language model trained on a full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Frequent
words get dedicated model symbols. All other words are hashed by suffix into shared symbols, whose
probability is split in proportion to the words' exact counts plus one. One extra count per shared
symbol is reserved for unseen words.

Training runs in rounds over disjoint shards of the documents. Each task starts from the broadcast
weights and applies gradient updates on its own partition, and Spark averages the updates (McDonald,
Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import (
    sliding_uint64_view,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack,
    segment_sums,
    unpack,
)
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.maxent import ROWS, SYMBOLS, WIDTH, MaxEntModel, context_hashes
from rxsieve.llm.tasks import Batches, sum_over_batches, split_batches, map_batches
from rxsieve.scaling.joins import salted_join
from rxsieve.workspace import scratch_table

_SUFFIX_BYTES = 3
_WORDS_PER_SHARED_SYMBOL = 64
_ROWS_PER_BLOCK = 1024
_BLOCK_SHAPE = (_ROWS_PER_BLOCK, WIDTH + 1)
_TASKS_PER_MERGE = 512
_COUNT_BATCH_BYTES = 16 << 20


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` into a flat token array and per-text offsets; the end token is ""."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.flatten(), tokens.offsets.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class SymbolVocabulary:
    """The ``words`` with dedicated symbols, and the number of symbols ``shared`` by all others."""

    words: pa.Array
    shared: int

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its symbol id."""
        data, offsets = unpack(tokens)
        sizes = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        suffixes = (
            sliding_uint64_view(data)[offsets[1:] - sizes].view(np.int64)
            & (1 << 8 * sizes) - 1
        )
        suffix_buckets = (
            mix64(suffixes.view(np.uint64)) % np.uint64(self.shared)
        ).view(np.int64)
        word_ids = (
            pc.index_in(tokens.cast(pa.string()), self.words).fill_null(-1).to_numpy()
        )
        return np.where(word_ids >= 0, word_ids, len(self.words) + suffix_buckets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with the exact count of every training token.

    ``counts`` holds all token counts, as ``word`` and ``uses``. ``commonest`` is a bounded table of
    the most frequent ones. ``masses`` holds the sum of add-one smoothed word counts per symbol.
    """

    counts: DataFrame
    commonest: pa.Table
    tokens: int
    distinct_tokens: int
    symbols: SymbolVocabulary
    masses: np.ndarray
    maxent: MaxEntModel


def train_language_model(
    docs: DataFrame,
    rounds: int = 2,
    learning_rate: float = 0.3,
    max_broadcast_words: int = 250_000,
) -> LanguageModel:
    """Count every token in ``docs`` and train a model with one gradient update per token.

    More ``rounds`` average the tasks' weights more often, at the cost of one scan per round.
    Weights depend slightly on how ``docs`` is partitioned; counts do not. ``max_broadcast_words``
    limits the counts broadcast to executors and does not affect scores. If ``docs`` is empty, every
    token has probability 1.
    """
    texts_df = docs.select(document_text())
    counts_df = scratch_table(_count_tokens(texts_df))
    n_tokens, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    top_words = _most_frequent_words(counts_df, max(max_broadcast_words, SYMBOLS))

    vocab_words = top_words["word"][: SYMBOLS // 2].combine_chunks()
    n_shared = min(
        1 + (n_distinct - len(vocab_words)) // _WORDS_PER_SHARED_SYMBOL,
        SYMBOLS - len(vocab_words),
    )
    vocab = SymbolVocabulary(vocab_words, n_shared)

    def compute_symbol_masses(batch: pa.RecordBatch) -> np.ndarray:
        smoothed_counts = batch["uses"].to_numpy() + 1
        return np.bincount(vocab.of(batch["word"]), smoothed_counts, SYMBOLS).astype(
            np.int64
        )

    masses = sum_over_batches(counts_df, compute_symbol_masses, SYMBOLS)
    masses[len(vocab_words) : len(vocab_words) + n_shared] += 1

    maxent = MaxEntModel.untrained(masses)
    for round_idx in range(rounds):
        shard_df = texts_df.filter(F.pmod(F.xxhash64("text"), rounds) == round_idx)
        maxent = _train_round(shard_df, vocab, maxent, learning_rate)
    top_words = top_words[:max_broadcast_words]
    return LanguageModel(
        counts_df, top_words, n_tokens, n_distinct, vocab, masses, maxent
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            token_counts = pc.value_counts(split_tokens(batch["text"])[0])
            yield pa.record_batch(token_counts.flatten(), ["word", "uses"])

    partial_counts_df = map_batches(
        texts_df, count_batch_tokens, "word string, uses long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))


def _most_frequent_words(
    counts_df: DataFrame, top_n: int, max_word_bytes: int = 64
) -> pa.Table:
    """Collect the ``top_n`` most frequent words, skipping long words to bound the table size."""
    short_words_df = counts_df.filter(F.octet_length("word") <= max_word_bytes)
    # There are at most sqrt(2n) distinct counts among n tokens, so this histogram stays small.
    histogram = (
        short_words_df.groupBy("uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    cutoff_idx = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), top_n)
    min_count = (
        histogram["uses"][cutoff_idx].as_py() if cutoff_idx < len(histogram) else 0
    )
    top_df = (
        short_words_df.filter(F.col("uses") >= min_count)
        .orderBy(F.desc("uses"), "word")
        .limit(top_n)
    )
    schema = pa.schema({"word": pa.string(), "uses": pa.int64()})
    return top_df.toArrow().cast(schema).combine_chunks()


def _train_round(
    texts_df: DataFrame,
    vocab: SymbolVocabulary,
    maxent: MaxEntModel,
    learning_rate: float,
) -> MaxEntModel:
    """Update each weight row by the mean delta across tasks, weighted by their usage counts."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast(maxent)

    def train_partition(batches: Batches) -> Batches:
        initial_model = broadcast.value
        model = broadcast.value.copy()
        for batch in split_batches(batches, "text"):
            tokens, offsets = split_tokens(batch["text"])
            symbol_ids = vocab.of(tokens)
            model.learn(context_hashes(symbol_ids, offsets), symbol_ids, learning_rate)
        usage_counts = (model.uses - initial_model.uses)[:, None]
        if usage_counts.any():
            sums = np.hstack(
                [usage_counts * (model.weights - initial_model.weights), usage_counts]
            )
            block_ids = np.arange(ROWS // _ROWS_PER_BLOCK + 1)
            yield pa.record_batch(
                {
                    "block": block_ids[:-1],
                    "task": np.full(
                        len(block_ids) - 1, TaskContext.get().partitionId()
                    ),
                    "tasks": np.ones(len(block_ids) - 1, np.int64),
                    "sums": pack(sums.ravel(), block_ids * np.prod(_BLOCK_SHAPE)),
                }
            )

    def merge_updates(updates: pa.Table) -> pa.Table:
        updates = updates.sort_by("task")
        sums = np.sum(list(_iter_update_blocks(updates)), axis=0)
        n_tasks = pc.sum(updates["tasks"]).as_py()
        return pa.table(
            {**updates[:1].to_pydict(), "tasks": [n_tasks], "sums": [sums.tobytes()]}
        )

    schema = "block long, task long, tasks long, sums binary"
    merged = (
        map_batches(texts_df, train_partition, schema)
        .groupBy("block", F.floor(F.col("task") / _TASKS_PER_MERGE))
        .applyInArrow(merge_updates, schema)
        .groupBy("block")
        .applyInArrow(merge_updates, schema)
        .toArrow()
    )
    broadcast.destroy()

    updated_model = maxent.copy()
    for block_id, n_tasks, sums in zip(
        merged["block"].to_pylist(), merged["tasks"], _iter_update_blocks(merged)
    ):
        rows = slice(block_id * _ROWS_PER_BLOCK, (block_id + 1) * _ROWS_PER_BLOCK)
        updated_model.weights[rows] += sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        updated_model.uses[rows] += sums[:, -1] / n_tasks.as_py()
    return updated_model


def _iter_update_blocks(updates: pa.Table) -> Iterator[np.ndarray]:
    for buffer in updates["sums"].to_pylist():
        yield np.frombuffer(buffer, np.float32).reshape(_BLOCK_SHAPE)


def _find_word_indices(
    known_words: pa.ChunkedArray, query_words: pa.Array
) -> np.ndarray:
    """Return the index in ``known_words`` of each distinct query word, or -1 if it is missing.

    The hash table is built only on ``query_words``, the smaller side.
    """
    indices = np.full(len(query_words) + 1, -1)
    indices[pc.index_in(known_words, query_words).fill_null(-1).to_numpy()] = np.arange(
        len(known_words)
    )
    return indices[:-1]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text under ``model``. ``base_score`` is the same
    under an add-one smoothed unigram baseline, and ``n_known`` counts the tokens seen in training.
    Only words too rare to be broadcast are shuffled, to look up their exact counts.

    A null text is treated as empty, so it has one token. Null ids and duplicate rows are scored
    like any other row, extra columns are ignored, and empty input produces empty output.
    """
    model_state = (
        model.commonest,
        model.symbols,
        np.log10(np.maximum(model.masses, 1)),
        model.maxent,
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(model_state)

    def score_batches(batches: Batches) -> Batches:
        top_words, vocab, log_masses, maxent = broadcast.value
        log_counts = np.append(np.log10(top_words["uses"].to_numpy() + 1.0), 0)
        log10_probabilities = maxent.scorer()
        for batch in split_batches(batches, "text"):
            tokens, offsets = split_tokens(batch["text"])
            encoded = tokens.dictionary_encode()
            words = encoded.dictionary
            word_ids = encoded.indices.to_numpy()
            symbol_ids = vocab.of(words).take(word_ids)
            log_prob_per_count = log10_probabilities(
                context_hashes(symbol_ids, offsets), symbol_ids
            )
            log_prob_per_count -= log_masses[symbol_ids]
            top_word_idx = _find_word_indices(top_words["word"], words).take(word_ids)
            is_rare = top_word_idx < 0
            rare_offsets = lengths_to_offsets(segment_sums(is_rare, offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "per_count": segment_sums(log_prob_per_count, offsets, np.float64),
                    "log_counts": segment_sums(
                        log_counts[top_word_idx], offsets, np.float64
                    ),
                    "rare": to_list_array(tokens.filter(is_rare), rare_offsets),
                    "n_rare": np.diff(rare_offsets),
                }
            )

    schema = (
        "doc_id long, n_tokens long, per_count double, log_counts double,"
        " rare array<string>, n_rare long"
    )
    scored_df = map_batches(
        docs.select(doc_id(), document_text()), score_batches, schema
    )
    # Materialize to keep the generated row ids stable; they distinguish even duplicate rows.
    scored_df = scratch_table(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words_df = scored_df.select("row", F.explode("rare").alias("word"))
    rare_counts_df = (
        salted_join(rare_words_df, model.counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("uses") + 1)).alias("log_rare"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    log_total = F.log10(F.lit(model.tokens + model.distinct_tokens + 1))
    return scored_df.join(rare_counts_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("n_rare") + F.zeroifnull("n_found")).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (log_counts + F.col("per_count")).alias("score"),
    )
