"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from rxsieve.functions.hashing import digest
from rxsieve.scaling.hot_keys import HOT_KEY_ID, SPLIT_COUNT, HotKeys, find_hot_keys
from rxsieve.workspace import checkpoint, scratch_table

BROADCAST_BYTES_SETTING = "spark.rxsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SALT = "_salt"
_BYTES_PER_FIELD = 16
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def fits_broadcast(side: DataFrame, allowance: int = 1) -> bool:
    """Check whether the estimated size of ``side`` is small enough to broadcast.

    The limit is ``allowance`` times the broadcast threshold. Triggers a Spark job.
    """
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in side.schema
        if isinstance(field.dataType, (StringType, ArrayType, StructType))
    ]
    row_bytes = sum(byte_lengths, F.lit(_BYTES_PER_FIELD * (len(side.columns) + 1)))
    return (
        side.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= allowance * _get_broadcast_threshold(side)


def _get_broadcast_threshold(side: DataFrame) -> int:
    return int(
        side.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    allowance: int = 1,
    reused: bool = False,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``side`` is small enough, otherwise fall back to a salted join.

    ``side`` is read twice, so it should be materialized or checkpointed. It is broadcast up to a
    size of ``allowance`` times ``spark.rxsieve.broadcastBytes``. With ``reused``, the result of a
    salted join is materialized to avoid repeating the shuffle. When chaining joins, pass the first
    input as ``sampled`` so that hot key detection does not recompute the earlier joins.
    """
    if fits_broadcast(side, allowance):
        return _join(rows, F.broadcast(side), keys, how)
    hot = find_hot_keys(rows if sampled is None else sampled, keys)
    joined_df = salted_join(rows, side, keys, how, hot=hot)
    return scratch_table(joined_df) if reused else joined_df


def screened_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join, shuffling only the rows that may have a match.

    If ``side`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, within
    the same size limit. Rows that pass it are joined exactly, so false positives only cost time.
    Both tables are read several times, and their ``keys`` must have the same types.
    """
    if fits_broadcast(side):
        return _join(rows, F.broadcast(side), keys, how)
    max_words = _get_broadcast_threshold(side) // (3 * _BYTES_PER_FIELD)
    word_index, mask = _bloom_filter_bits(
        keys, max(1, min(side.count() // _KEYS_PER_WORD, max_words))
    )
    bloom_df = checkpoint(
        side.groupBy(word_index.alias("_word_no")).agg(F.bit_or(mask).alias("_word"))
    )
    might_match = (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    candidates_df, unmatched_df = (
        rows.join(F.broadcast(bloom_df), might_match, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined_df = salted_join(candidates_df, side, keys, how)
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def _bloom_filter_bits(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in a Bloom filter of ``num_words`` 64-bit words."""
    key_hash = digest(*keys)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (F.call_function("shiftleft", one, offset) for offset in offsets)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to reduce skew.

    Each row of a hot key gets a salt, and the matching ``side`` rows are replicated for every salt
    value. The salt is derived from the row's content and input partition instead of a random
    number, so a task retried after executor loss assigns the same salts.

    Pass ``hot`` if the hot keys are known; they may be keyed on a subset of ``keys``.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return _join(rows, side, keys, how, condition)
    joined_df = _join(
        _add_salt(rows, hot),
        _replicate_per_salt(side, hot),
        [*keys, _SALT],
        how,
        condition,
    )
    return joined_df.drop(_SALT)


@contextmanager
def standing_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that runs an inner :func:`salted_join` against ``rows``.

    ``rows`` is shuffled, sorted and cached once. It should be materialized, because cached
    partitions are read again from the source after executor loss.
    """
    hot = find_hot_keys(rows, keys)
    if hot:
        rows, keys = _add_salt(rows, hot), [*keys, _SALT]
    cached_df = rows.repartition(*keys).sortWithinPartitions(*keys).persist()

    def join(side: DataFrame) -> DataFrame:
        return _join(
            cached_df, _replicate_per_salt(side, hot) if hot else side, keys, "inner"
        ).drop(_SALT)

    try:
        yield join
    finally:
        cached_df.unpersist()


def _add_salt(rows: DataFrame, hot: HotKeys) -> DataFrame:
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.col(SPLIT_COUNT))
    return (
        hot.tag(rows)
        .withColumn(_SALT, F.zeroifnull(salt))
        .drop(HOT_KEY_ID, SPLIT_COUNT)
    )


def _replicate_per_salt(side: DataFrame, hot: HotKeys) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.coalesce(SPLIT_COUNT, F.lit(1)) - 1))
    return hot.tag(side).withColumn(_SALT, salt_values).drop(HOT_KEY_ID, SPLIT_COUNT)


def _join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``rows``."""
    side_keys = {key: f"_side_{key}" for key in keys}
    join_conditions = [
        F.col(key) == F.col(side_key) for key, side_key in side_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(side.withColumnsRenamed(side_keys), join_conditions, how).drop(
        *side_keys.values()
    )
