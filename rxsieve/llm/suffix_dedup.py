"""Exact substring deduplication of a corpus, using suffix arrays over a prefix-free parse.

A *window* is a suffix truncated to the minimum match length. Equal windows are adjacent in suffix
order. That order is built per bucket, so that no task needs the whole corpus:

1. Parse all texts. A window's bucket key, its *anchor*, is the longest phrase fully contained in
   it. Equal windows share an anchor, so windows whose anchor occurs only once are unique.
2. Extract runs of windows with the remaining anchors as *excerpts*, and deduplicate them.
3. Shrink any bucket that is too large for a task by sorting it in chunks and setting aside
   redundant windows, then split it by re-anchoring the rest on progressively longer substrings.
4. In each task, sort the dictionary and the parse of its highly repetitive excerpts, combine the
   two into suffix order, and emit the windows that equal an adjacent one.

Phrase hashes are only used for bucketing. Windows are compared by their bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    range_minima,
    concat_ranges,
    run_start_mask,
    segment_sums,
    unpack,
)
from rxsieve.llm.documents import doc_id, row_key, unique_column_name
from rxsieve.llm.prefix_free import Parse, RollingHash, sort_windows, window_starts
from rxsieve.llm.tasks import Batches, split_batches, map_batches
from rxsieve.scaling.joins import lookup_join, salted_join
from rxsieve.session import session_settings
from rxsieve.workspace import materialize_result, scratch_table

PASSAGE_BYTES = 400
BUCKET_BYTES = 1 << 20

_WINDOWS_PER_BLOCK = 1 << 15
_BYTES_PER_BATCH = 1 << 18
_SLACK_DIVISOR = 6
# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
# Every step is materialized as a table, so its shuffle files can be deleted once it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return data.substr(start.cast("int") + 1, (end - start).cast("int"))


def _evaluate_once(data: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(data)``, binding ``data`` once so Spark does not copy it for every span."""
    return F.transform(F.array(data), func)[0]


def _iter_overlapping_blocks(
    texts: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split texts of any size into overlapping blocks, with each window in exactly one block.

    Yields batches of blocks: their bytes and offsets, and each block's row and start in that row.
    """
    data, offsets = unpack(texts)
    block_counts = -(
        -np.maximum(np.diff(offsets) - length + 1, 0) // _WINDOWS_PER_BLOCK
    )
    rows = segment_ids(lengths_to_offsets(block_counts))
    relative_starts = (
        concat_ranges(np.zeros_like(block_counts), block_counts) * _WINDOWS_PER_BLOCK
    )
    starts = offsets[rows] + relative_starts
    ends = np.minimum(starts + _WINDOWS_PER_BLOCK + length - 1, offsets[rows + 1])
    for batch in batch_slices(lengths_to_offsets(ends - starts), _BYTES_PER_BATCH):
        buffer = np.concatenate(
            [data[start:end] for start, end in zip(starts[batch], ends[batch])]
        )
        yield buffer, lengths_to_offsets(ends[batch] - starts[batch]), rows[
            batch
        ], relative_starts[batch]


def _phrase_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and anchor count of each run of same-anchor windows.

    The rare windows that contain no complete phrase get anchor 0, which never counts as unique.
    """
    hashes = RollingHash(data)
    parse = Parse.of(hashes, offsets, length)
    starts = parse.starts[parse.between_triggers]
    ends = parse.ends[parse.between_triggers]
    phrase_hashes = hashes.between(starts, ends).view(np.int64)
    priority_order = np.lexsort((phrase_hashes, starts - ends))

    # The set of phrases inside a window changes only at these positions.
    bounds = np.concatenate(
        [offsets, offsets[1:] - length + 1, ends - length, starts + 1]
    )
    bounds = np.sort(np.maximum(bounds, 0))
    bounds = bounds[run_start_mask(bounds)]
    text_ends = offsets[np.searchsorted(offsets, bounds[:-1], "right")]
    in_text = bounds[:-1] + length <= text_ends
    positions = bounds[:-1][in_text]
    n_windows = np.diff(bounds)[in_text]
    text_ends = text_ends[in_text]

    phrase_ranges = np.searchsorted(starts, positions), np.searchsorted(
        ends, positions + length, "right"
    )
    best_ranks = range_minima(np.argsort(priority_order) + 1, *phrase_ranges)
    anchors = np.append(0, phrase_hashes[priority_order])[best_ranks]
    run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(text_ends))
    run_offsets = np.append(run_starts, len(anchors))
    anchor_counts = segment_sums(run_start_mask(best_ranks), run_offsets) + 2 * (
        anchors[run_starts] == 0
    )
    return (
        positions[run_starts],
        segment_sums(n_windows, run_offsets),
        anchors[run_starts],
        anchor_counts,
    )


def _redundant_window_mask(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose window equals at least two earlier windows.

    Such a window is a known duplicate, and the first two occurrences represent it in later steps.
    """
    starts, equals_previous = sort_windows(data, offsets, length)
    group_ids, starts = np.divmod(
        np.sort(np.cumsum(~equals_previous) * len(data) + starts), len(data)
    )
    is_redundant = np.zeros(len(data), bool)
    is_redundant[starts[2:][group_ids[2:] == group_ids[:-2]]] = True
    return is_redundant


def _minimizer_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return runs of windows with the same minimum hash over ``length - slack``-byte substrings.

    Redundant windows need no bucket, and form runs with a null anchor.
    """
    starts = window_starts(offsets, length)
    is_redundant = _redundant_window_mask(data, offsets, length)[starts]
    hashes = RollingHash(data).sliding(length - slack).view(np.int64)
    anchors = range_minima(hashes, starts, starts + slack + 1) * ~is_redundant
    rows = segment_ids(offsets)[starts]
    run_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(is_redundant) | run_start_mask(rows)
    )
    anchors = pa.array(anchors[run_starts], mask=is_redundant[run_starts])
    return starts[run_starts], np.diff(run_starts, append=len(starts)), anchors


def _slice_excerpts(runs: DataFrame, start: Column) -> DataFrame:
    """Slice ``size`` bytes from ``bytes`` at ``skip``; ``start`` is the offset in the document."""
    excerpt = _slice_bytes(F.col("bytes"), F.col("skip"), F.col("skip") + F.col("size"))
    excerpts = runs.select(
        "key", "anchor", start.alias("start"), "size", excerpt.alias("bytes")
    )
    return excerpts.withColumn("digest", F.unhex(F.sha2("bytes", 256)))


def _find_candidate_excerpts(docs: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once in the corpus."""

    def find_anchor_runs(batches: Batches) -> Batches:
        for batch in batches:
            for data, offsets, rows, block_starts in _iter_overlapping_blocks(
                batch["bytes"], length
            ):
                run_starts, n_windows, anchors, anchor_counts = _phrase_anchors(
                    data, offsets, length
                )
                block_ids = np.searchsorted(offsets, run_starts, "right") - 1
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows[block_ids]),
                        "anchor": anchors,
                        "skip": block_starts[block_ids]
                        + run_starts
                        - offsets[block_ids],
                        "size": n_windows + length - 1,
                        "times_met": anchor_counts,
                    }
                )

    texts = docs.filter(F.octet_length("text") >= length)
    texts = texts.select(row_key().alias("key"), _text_bytes().alias("bytes"))
    schema = f"{_KEY_SCHEMA}, anchor long, skip long, size long, times_met long"
    runs = scratch_table(map_batches(texts, find_anchor_runs, schema))
    anchor_totals = runs.groupBy("anchor").agg(F.sum("times_met").alias("total"))
    candidates = (
        salted_join(
            runs, anchor_totals.filter(F.col("total") > 1), ["anchor"], "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("anchor", "skip", "size")).alias("stretches"))
    )
    with_runs = texts.join(scratch_table(candidates), "key")
    return _slice_excerpts(
        with_runs.select("key", "bytes", F.inline("stretches")), F.col("skip")
    )


def _reanchor_excerpts(excerpts: DataFrame, length: int, slack: int) -> DataFrame:
    """Split excerpts into runs of windows anchored on a substring of ``length - slack`` bytes."""

    def find_minimizer_runs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            data, offsets = unpack(batch["bytes"])
            run_starts, n_windows, anchors = _minimizer_anchors(
                data, offsets, length, slack
            )
            row_offsets = np.searchsorted(run_starts, offsets)
            relative_starts = run_starts - offsets[segment_ids(row_offsets)]
            runs = pa.record_batch(
                {
                    "anchor": anchors,
                    "skip": relative_starts,
                    "size": n_windows + length - 1,
                }
            )
            yield batch.append_column(
                "stretches", to_list_array(runs.to_struct_array(), row_offsets)
            )

    run_type = "struct<anchor: long, skip: long, size: long>"
    schema = f"{_KEY_SCHEMA}, start long, bytes binary, stretches array<{run_type}>"
    with_runs = map_batches(
        excerpts.select("key", "start", "bytes"), find_minimizer_runs, schema
    )
    with_runs = with_runs.select("key", "start", "bytes", F.inline("stretches"))
    return _slice_excerpts(with_runs, F.col("start") + F.col("skip"))


def _split_oversized_buckets(
    excerpts: DataFrame, length: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets whose distinct excerpts exceed ``bucket_bytes``, keeping equal windows together.

    Returns the excerpts still to be compared and those found to be fully duplicated. The slack
    shrinks on every pass. At 0 the anchor is the whole window, so a bucket has one distinct window.
    """
    within_limit = excerpts.limit(0)
    redundant = excerpts.limit(0)
    slack = length
    while slack:
        oversized = scratch_table(
            excerpts.select("anchor", "digest", "size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("total"), F.count("*").alias("excerpts"))
            .filter((F.col("total") > bucket_bytes) & (F.col("excerpts") > 1))
            .select("anchor")
        )
        if oversized.isEmpty():
            break
        slack //= _SLACK_DIVISOR
        within_limit = within_limit.union(
            lookup_join(excerpts, oversized, ["anchor"], "left_anti")
        )
        to_split = lookup_join(excerpts, oversized, ["anchor"], "left_semi")
        reanchored = scratch_table(_reanchor_excerpts(to_split, length, slack))
        redundant = redundant.union(reanchored.filter(F.isnull("anchor")))
        excerpts = reanchored.filter(F.isnotnull("anchor"))
    return within_limit.union(excerpts), redundant


def _repeats_by_digest(excerpts: DataFrame, length: int) -> DataFrame:
    """Return the offset (``skip``) and ``size`` of each duplicate window run per distinct excerpt."""

    def find_duplicate_runs(batches: Batches) -> Batches:
        for batch in batches:
            for bucket_slice in batch_slices(
                lengths_to_offsets(batch["total"].to_numpy()), _BYTES_PER_BATCH
            ):
                digests, texts, copies = (
                    batch["excerpts"][bucket_slice].flatten().flatten()
                )
                # One extra copy is enough to represent any number of duplicates.
                with_copies = pa.concat_arrays(
                    [texts, texts.filter(copies.to_numpy() > 1)]
                )
                data, offsets = unpack(with_copies)
                starts, equals_previous = sort_windows(data, offsets, length)

                is_duplicate = np.zeros(len(data), bool)
                is_duplicate[
                    starts[equals_previous | np.append(equals_previous[1:], False)]
                ] = True
                positions = np.flatnonzero(is_duplicate[: offsets[len(texts)]])
                rows = segment_ids(offsets)[positions]
                is_run_start = run_start_mask(
                    positions - np.arange(len(positions))
                ) | run_start_mask(rows)
                skips = positions - offsets[rows]
                sizes = skips[np.roll(is_run_start, -1)] + length - skips[is_run_start]
                yield pa.record_batch(
                    {
                        "digest": digests.take(rows[is_run_start]),
                        "skip": skips[is_run_start],
                        "size": sizes,
                    }
                )

    buckets = (
        excerpts.groupBy("anchor", "digest", "bytes")
        .agg(F.count("*").alias("copies"))
        .groupBy("anchor")
        .agg(
            F.sum(F.length("bytes")).alias("total"),
            F.collect_list(F.struct("digest", "bytes", "copies")).alias("excerpts"),
        )
    )
    return map_batches(
        buckets.drop("anchor"),
        find_duplicate_runs,
        "digest binary, skip long, size long",
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans; both starts and ends must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        opening,
        closing,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _with_duplicate_spans(
    docs: DataFrame, name: str, length: int, bucket_bytes: int
) -> DataFrame:
    """Add the column ``name`` with the maximal byte spans covered by duplicate windows."""
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession

    def compute_spans() -> DataFrame:
        excerpts = materialize_result(
            spark, lambda: _find_candidate_excerpts(docs, length)
        )
        excerpts, redundant = _split_oversized_buckets(excerpts, length, bucket_bytes)
        duplicate_runs = scratch_table(_repeats_by_digest(excerpts, length))
        start = F.col("start")
        span = F.struct(start, (start + F.col("size")).alias("end"))
        return (
            salted_join(
                excerpts.select("key", start, "digest"),
                duplicate_runs,
                ["digest"],
                "inner",
            )
            .select("key", (start + F.col("skip")).alias("start"), "size")
            .unionByName(redundant.select("key", start, "size"))
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(span)).alias("spans"))
            .select("key", _merged(F.col("spans")).alias("spans"))
        )

    key_col = unique_column_name(docs, "key")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        spans_by_key = materialize_result(spark, compute_spans).toDF(key_col, name)
    joined = (
        docs.withColumn(key_col, row_key())
        .join(spans_by_key, key_col, "left")
        .drop(key_col)
    )
    return joined.withColumn(name, F.coalesce(name, F.array()))


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return ``data`` without the bytes covered by ``spans``, which must be in ascending order."""
    starts = F.array_prepend(spans.end, F.lit(0).cast("long"))
    ends = F.array_append(spans.start, F.length(data).cast("long"))
    # array_join only accepts strings, so round-trip the segments through hex.
    segments = _evaluate_once(
        data,
        lambda text: F.zip_with(
            starts, ends, lambda start, end: F.hex(_slice_bytes(text, start, end))
        ),
    )
    return F.when(F.size(spans) == 0, data).otherwise(
        F.unhex(F.array_join(segments, ""))
    )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = PASSAGE_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never span two documents. All occurrences are removed, including the first. Returns for each
    row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` inclusive,
    ``end`` exclusive), and the ``kept`` bytes, which may contain partial characters.
    ``bucket_bytes`` limits how much a task sorts at once and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows
    count as separate occurrences. Null ids are handled normally, extra columns are ignored, and
    empty input gives an empty result.
    """
    with_spans = _with_duplicate_spans(
        docs.select(doc_id(), "text"), "spans", length, bucket_bytes
    )
    return with_spans.withColumn("bytes", _text_bytes()).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("spans"), F.col("bytes")).alias("kept"),
    )


def _expand_to_char_boundaries(span: Column, text: Column) -> Column:
    """Expand ``span`` to the nearest UTF-8 character boundaries in ``text``."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * step)
        return F.filter(
            candidates,
            lambda i: ~_slice_bytes(text, i, i + 1).between(*_UTF8_CONTINUATION_RANGE),
        )[0]

    return F.struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )


def strip_duplicate_passages(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    only: Callable[[Column], Column] = lambda passage: F.lit(True),
) -> DataFrame:
    """Remove the passages found by :func:`remove_duplicate_substrings`, preserving all columns.

    ``only`` is a predicate on a passage's text that selects which passages to remove. Partially
    covered characters are removed entirely, and ``n_chars`` is updated if present. Documents that
    lose all their text are dropped. Other rows, including null and empty texts, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    data_col = unique_column_name(docs, "bytes")
    spans, data = F.col(spans_col), F.col(data_col)

    def select_spans_to_remove(text: Column) -> Column:
        expanded = F.transform(
            spans, lambda span: _expand_to_char_boundaries(span, text)
        )
        return F.filter(
            expanded,
            lambda span: only(_slice_bytes(text, span.start, span.end).cast("string")),
        )

    is_modified = F.size(spans) > 0
    utf8_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    stripped = (
        _with_duplicate_spans(utf8_docs, spans_col, length, BUCKET_BYTES)
        .withColumn(data_col, F.col("text").cast("binary"))
        .withColumn(spans_col, _evaluate_once(data, select_spans_to_remove))
        .withColumn("text", _remove_spans(spans, data).cast("string"))
    )
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, new_length).otherwise(F.col("n_chars"))
        stripped = stripped.withColumn("n_chars", n_chars)
    return stripped.filter(~is_modified | (F.col("text") != "")).drop(
        spans_col, data_col
    )
