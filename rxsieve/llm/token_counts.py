"""Exact token counts using a two-tier lookup that avoids shuffling pre-tokens.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall
back to the second tier, the Python worker's cache, and then to the tokenizer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_view,
    mix64,
    segment_sums,
    unpack,
)
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.tasks import Batches, split_batches, map_batches, make_text_udf
from rxsieve.llm.tokenizer import (
    ID_TYPE,
    TOKENIZE_BATCH_BYTES,
    SharedTokenizer,
    WorkerTokenizer,
)

_KEY_BYTES = 15
_SAMPLE_TASKS = 4
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class LengthTable:
    """Hash table mapping pre-tokens to token counts, using 17 bytes per slot.

    Each slot stores the full pre-token (up to 15 bytes), so hash collisions never cause false hits.
    """

    fronts: np.ndarray
    backs: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table from ``pre_tokens``, keeping the first entry on a slot collision."""
        size = 2 << len(pre_tokens).bit_length()
        low_words, high_words, slots = _keys(pre_tokens, size)
        eligible = np.flatnonzero(high_words)
        used_slots, first_indices = np.unique(slots[eligible], return_index=True)
        selected = eligible[first_indices]
        # An empty slot must not match any key, including an oversized pre-token's zero high word.
        table = cls(
            np.zeros(size, np.uint64),
            np.ones(size, np.uint64),
            np.zeros(size, np.uint8),
        )
        table.fronts[used_slots], table.backs[used_slots] = (
            low_words[selected],
            high_words[selected],
        )
        table.lengths[used_slots] = lengths[selected]
        return table

    def look_up(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for ``pre_tokens`` and the indices of misses, whose counts are invalid."""
        low_words, high_words, slots = _keys(pre_tokens, len(self.lengths))
        is_miss = (self.fronts[slots] != low_words) | (self.backs[slots] != high_words)
        return self.lengths[slots].astype(np.int64), np.flatnonzero(is_miss)


def _keys(
    pre_tokens: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's low word, high word (including its size; 0 if too long) and slot."""
    data, offsets = unpack(pre_tokens)
    starts, sizes = offsets[:-1], np.diff(offsets)
    words = sliding_uint64_view(data)
    low_words = words[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
    high_words = words[starts + 8] & _PREFIX_MASKS[np.clip(sizes - 8, 0, 7)]
    high_words |= sizes.astype(np.uint64) << np.uint64(56)
    high_words[sizes > _KEY_BYTES] = 0
    slots = mix64(low_words * HASH_MULTIPLIER + high_words) & np.uint64(table_size - 1)
    return low_words, high_words, slots.view(np.int64)


def _encoded_lengths(tokenizer: WorkerTokenizer, pre_tokens: pa.Array) -> np.ndarray:
    return np.diff(unpack(tokenizer.encode_pre_tokens(pre_tokens), ID_TYPE)[1])


def _most_frequent_pre_tokens(count_tables: list[pa.Table], entries: int) -> pa.Table:
    summed = pa.concat_tables(count_tables).group_by("pre_token", use_threads=False)
    summed = summed.aggregate([("uses", "sum")]).rename_columns({"uses_sum": "uses"})
    return summed.sort_by([("uses", "descending")])[:entries]


def build_length_table(
    docs: DataFrame, tokenizer: SharedTokenizer, entries: int, sample_documents: int
) -> LengthTable:
    """Build a table of the ``entries`` most frequent pre-tokens in a sample of ``docs``.

    The sample has about ``sample_documents`` rows and affects only lookup speed, never the results.
    """

    def count_pre_tokens(batches: Batches) -> Batches:
        count_tables = []
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_BYTES):
            batch_counts = pc.value_counts(tokenizer.local().split(batch["text"])[0])
            count_tables.append(pa.table(batch_counts.flatten(), ["pre_token", "uses"]))
            count_tables = [_most_frequent_pre_tokens(count_tables, 2 * entries)]
        for counts in count_tables:
            fits_key = pc.less_equal(pc.binary_length(counts["pre_token"]), _KEY_BYTES)
            yield from counts.filter(fits_key)[:entries].to_batches()

    fraction = min(1.0, sample_documents / max(1, docs.count()))
    sample = (
        docs.sample(fraction, seed=0).select(document_text()).repartition(_SAMPLE_TASKS)
    )
    frequencies = map_batches(
        sample, count_pre_tokens, "pre_token binary, uses long"
    ).toArrow()
    pre_tokens = (
        _most_frequent_pre_tokens([frequencies], entries)["pre_token"]
        .combine_chunks()
        .cast(pa.binary())
    )
    return LengthTable.build(
        pre_tokens, _encoded_lengths(tokenizer.local(), pre_tokens)
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = 100_000,
    sample_documents: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Counts match the tokenizer's output for the whole text, without added special tokens, truncation
    or padding. Null texts are treated as empty. Null ids and duplicate rows are counted normally,
    extra columns are ignored, and empty input gives an empty result. ``table_entries`` limits the
    broadcast size, at up to 68 bytes per entry.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    broadcast_table = spark.sparkContext.broadcast(
        build_length_table(docs, tokenizer, table_entries, sample_documents)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens, text_offsets = tokenizer.local().split(texts)
        lengths, misses = broadcast_table.value.look_up(pre_tokens)
        lengths[misses] = _encoded_lengths(tokenizer.local(), pre_tokens.take(misses))
        return pa.array(segment_sums(lengths, text_offsets))

    token_count_udf = make_text_udf(
        spark, count_batch_tokens, "long", TOKENIZE_BATCH_BYTES
    )
    return docs.select(doc_id(), document_text()).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count_udf("text").alias("n_tokens"),
    )
