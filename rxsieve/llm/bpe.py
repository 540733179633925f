"""Byte-level BPE encoding and decoding, with long texts encoded in parallel across tasks.

A long text is recursively halved, ignoring word boundaries, and Spark distributes the leaves over
the cluster. Their token ids are then merged pairwise up the same tree. Each merge re-encodes a
window around the split point, doubling it until it matches the existing ids on both sides.

One matching token per side is sufficient. A sequence is the BPE encoding of its text if and only
if each adjacent pair encodes to itself (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023), and after the splice every pair comes from one of three valid encodings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    batch_slices,
    unpack,
)
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.tasks import Batches, split_batches, map_batches
from rxsieve.llm.tokenizer import TOKENIZE_BATCH_BYTES, SharedTokenizer, WorkerTokenizer

_INITIAL_WINDOW_TOKENS = 32
# Whether the pre-tokenizer splits at a position depends on at most four characters on each side.
_PATTERN_CONTEXT_BYTES = 16
_DECODE_BATCH_IDS = 1 << 20


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively halve ``text``, yielding leaves of at most ``leaf_chars`` characters in order."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from split_into_leaves(text[: len(text) // 2], leaf_chars)
        yield from split_into_leaves(text[len(text) // 2 :], leaf_chars)


class TokenConcatenator:
    """Merges the token ids of consecutive text chunks into the encoding of the full text."""

    def __init__(self, tokenizer: WorkerTokenizer):
        self._tokenizer = tokenizer
        self._sizes = np.diff(unpack(tokenizer.token_bytes)[1])
        added_tokens = tokenizer.library.get_added_tokens_decoder().values()
        self._reach = _PATTERN_CONTEXT_BYTES + max(
            (len(t.content) for t in added_tokens), default=0
        )

    def tree(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Recursively merge each half of ``leaves``, then merge the two results."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.pair(self.tree(leaves[:middle]), self.tree(leaves[middle:]))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings, re-encoding a growing boundary window until both sides match."""
        width = _INITIAL_WINDOW_TOKENS
        while True:
            tail, head = left[-width:], right[:width]
            reencoded = self._mend(
                tail, head, len(tail) == len(left), len(head) == len(right)
            )
            if reencoded is not None:
                return np.concatenate([left[:-width], reencoded, right[width:]])
            width *= 2

    def _mend(
        self, tail: np.ndarray, head: np.ndarray, at_start: bool, at_end: bool
    ) -> np.ndarray | None:
        """Re-encode a boundary window and return its ids, or None if it is too small to verify.

        A token common to both encodings only counts as a match if it is far enough from the split
        point and the window edge that neither can have shifted a pre-token boundary.
        """
        old = np.concatenate([tail, head])
        window = unpack(self._tokenizer.token_bytes.take(old))[0]
        # A multi-byte character truncated by the window edge is left out of the new encoding.
        text = window.tobytes().decode(errors="ignore")
        new = self._tokenizer.library.encode(text, add_special_tokens=False).ids
        new = np.array(new, old.dtype)
        old_pos = lengths_to_offsets(self._sizes[old])
        new_pos = lengths_to_offsets(self._sizes[new]) + np.argmax(
            window & 0xC0 != 0x80
        )

        starts, old_idx, new_idx = np.intersect1d(
            old_pos[:-1], new_pos[:-1], return_indices=True
        )
        ends = old_pos[old_idx + 1]
        is_match = old[old_idx] == new[new_idx]

        def find_matches(low: int, high: int) -> np.ndarray:
            is_interior = (starts >= low + self._reach) & (ends <= high - self._reach)
            return np.flatnonzero(is_match & is_interior)

        split_pos = old_pos[len(tail)]
        before = find_matches(0, split_pos)
        after = find_matches(split_pos, len(window))
        if not (at_start or len(before)) or not (at_end or len(after)):
            return None
        keep_to, new_from = (
            (0, 0) if at_start else (old_idx[before[0]], new_idx[before[0]])
        )
        keep_from, new_to = (
            (len(old), len(new)) if at_end else (old_idx[after[0]], new_idx[after[0]])
        )
        return np.concatenate([old[:keep_to], new[new_from:new_to], old[keep_from:]])


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id`` and ``ids``, identical to encoding each text in one pass.

    No special tokens are added. Texts of over ``leaf_chars`` characters are split across tasks;
    the others are not shuffled. With ``round_trip``, a ``decoded`` column holds the decoded text.

    A null text is treated as empty and yields no tokens. Null document ids and duplicate rows are
    encoded normally, extra columns are ignored, and empty input gives empty output. Raises
    ``ValueError`` unless the file contains a byte-level BPE tokenizer with no normalizer.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    tokenizer = _load_byte_level_bpe(docs, tokenizer_file)
    id_type = tokenizer.narrow_id_type(0)
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "ids": to_list_array(ids.astype(np.int32), offsets),
        }
        if round_trip:
            columns["decoded"] = _decode_batch(tokenizer.local(), columns["ids"])
        return pa.record_batch(columns)

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_BYTES):
            yield build_batch(batch["doc_id"], *tokenizer.local().encode(batch["text"]))

    def merge_leaves(batches: Batches) -> Batches:
        concatenator = TokenConcatenator(tokenizer.local())
        for batch in batches:
            for row_idx, leaves in enumerate(batch["leaves"]):
                ids = concatenator.tree(
                    [np.frombuffer(leaf, id_type) for leaf in leaves.as_py()]
                )
                document = batch[row_idx : row_idx + 1]
                merged = build_batch(
                    document["doc_id"], ids, lengths_to_offsets([len(ids)])
                )
                yield merged.append_column("copies", document["copies"])

    texts = docs.select(doc_id(), document_text())
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    leaves = _encode_leaves(texts.filter(is_long), tokenizer, leaf_chars)
    long_texts = (
        map_batches(leaves, merge_leaves, f"{schema}, copies long")
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
    )
    return map_batches(texts.filter(~is_long), encode_short_texts, schema).unionByName(
        long_texts
    )


def _encode_leaves(
    texts: DataFrame, tokenizer: SharedTokenizer, leaf_chars: int
) -> DataFrame:
    """Return ``doc_id``, ``copies`` (row count) and ``leaves`` (packed ids) per distinct row."""
    key_schema = "doc_id long, digest string, leaf_no long"

    def split(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            leaves = [
                list(split_into_leaves(text, leaf_chars))
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("leaves", pa.array(leaves))

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.local().encode(batch["text"])
            packed = pack(ids.astype(tokenizer.narrow_id_type(0)), offsets)
            yield batch.drop_columns("text").append_column("ids", packed)

    hashed_df = texts.withColumn("digest", F.sha2("text", 256))
    leaves_df = (
        map_batches(
            hashed_df, split, "doc_id long, digest string, leaves array<string>"
        )
        .select("doc_id", "digest", F.posexplode("leaves").alias("leaf_no", "text"))
        .groupBy(
            "doc_id", "digest", F.col("leaf_no").cast("long").alias("leaf_no"), "text"
        )
        .agg(F.count("*").alias("copies"))
    )
    return (
        map_batches(leaves_df, encode, f"{key_schema}, copies long, ids binary")
        .groupBy("doc_id", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf_no", "ids")))["ids"].alias(
                "leaves"
            )
        )
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null list is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    tokenizer = _load_byte_level_bpe(encoded_df, tokenizer_file)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in batch_slices(
                batch["ids"].offsets.to_numpy(), _DECODE_BATCH_IDS
            ):
                text = _decode_batch(tokenizer.local(), batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, tokenizer.largest_id)
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded_df.select(doc_id(), ids), decode, "doc_id long, text string"
    )


def _decode_batch(tokenizer: WorkerTokenizer, ids: pa.Array) -> pa.Array:
    data, token_offsets = unpack(tokenizer.token_bytes.take(ids.flatten()))
    text_bytes = pack(
        data, token_offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def _load_byte_level_bpe(df: DataFrame, tokenizer_file: str) -> SharedTokenizer:
    tokenizer = SharedTokenizer(df.sparkSession, tokenizer_file)
    if not tokenizer.is_byte_level_bpe:
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE without normalizer")
    return tokenizer
