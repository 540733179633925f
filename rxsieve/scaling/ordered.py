"""Skew-tolerant sorting and window functions.

A regular window sorts each group in a single task. This module range-partitions oversized groups
into slices by sort order. Each slice is processed independently and gets its carry-over state,
such as the number of preceding rows, from a small table of per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxsieve.functions.hashing import digest
from rxsieve.scaling.hot_keys import HOT_KEY_ID, SPLIT_COUNT, HotKeys, find_hot_keys
from rxsieve.scaling.joins import fits_broadcast
from rxsieve.workspace import checkpoint

SLICE = "_slice"
TIE_BREAKER = "_tie"
_SORT_KEY = "_sort_key"
_SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class GroupFunction:
    """A window function decomposed into three steps so it can be evaluated across slices.

    ``summary`` aggregates one slice, given the sort key. ``carry`` computes each slice's carry-over
    state from the summaries, using a window over the group's slices. ``value`` computes a row's
    result from that state, which is null for an unsplit group, and a window over the row's slice.
    ``alone`` is the result for a single-row group, which needs no window.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]
    alone: Column


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> GroupFunction:
    """Compute the 1-based row number within the group."""
    return GroupFunction(
        summary=lambda _: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        value=lambda carry, window: F.row_number().over(window)
        + F.zeroifnull(carry).cast("long"),
        alone=F.lit(1),
    )


def running_sum(amount: Column) -> GroupFunction:
    """Compute the cumulative sum of a non-null ``amount``, including the current row."""
    return GroupFunction(
        summary=lambda _: F.sum(amount),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        value=lambda carry, window: F.sum(amount).over(_cumulative_frame(window))
        + F.zeroifnull(carry),
        alone=amount,
    )


def group_sum(amount: Column) -> GroupFunction:
    """Compute the sum of ``amount`` over the entire group."""
    return GroupFunction(
        summary=lambda _: F.sum(amount),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        value=lambda carry, window: F.coalesce(
            carry, F.sum(amount).over(_unbounded_frame(window))
        ),
        alone=amount,
    )


def first(column: str) -> GroupFunction:
    """Get the value of ``column`` from the first row of the group."""

    # Wrap the carry in a struct to distinguish a null first value from a missing carry.
    def get_first_value(carry: Column, window: WindowSpec) -> Column:
        first_in_slice = F.first(column).over(_cumulative_frame(window)).alias(column)
        return F.coalesce(carry, F.struct(first_in_slice))[column]

    return GroupFunction(
        summary=lambda order: F.min_by(F.struct(column), order),
        carry=lambda first_rows, window: F.first(first_rows).over(
            _cumulative_frame(window)
        ),
        value=get_first_value,
        alone=F.col(column),
    )


def previous(*columns: str) -> GroupFunction:
    """Get a struct of ``columns`` from the previous row (lag), or null for the first row."""
    return GroupFunction(
        summary=lambda order: F.max_by(F.struct(*columns), order),
        carry=lambda last_rows, window: F.lag(last_rows).over(window),
        value=lambda carry, window: F.coalesce(
            _offset_row(F.lag, columns, window), carry
        ),
        alone=F.lit(None),
    )


def following(*columns: str) -> GroupFunction:
    """Get a struct of ``columns`` from the next row (lead), or null for the last row."""
    return GroupFunction(
        summary=lambda order: F.min_by(F.struct(*columns), order),
        carry=lambda first_rows, window: F.lead(first_rows).over(window),
        value=lambda carry, window: F.coalesce(
            _offset_row(F.lead, columns, window), carry
        ),
        alone=F.lit(None),
    )


def _offset_row(
    offset_func: Callable[..., Column], columns: Sequence[str], window: WindowSpec
) -> Column:
    # Lag/lead on one struct is simpler, but Spark would shuffle both it and its source columns.
    fields = [offset_func(name).over(window).alias(name) for name in columns]
    return F.when(offset_func(F.lit(True)).over(window), F.struct(*fields))


def with_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    functions: dict[str, GroupFunction],
    hot: HotKeys | None = None,
    keep_slices: bool = False,
) -> DataFrame:
    """Add one column per entry of ``functions``, computed within the groups defined by ``keys``.

    Null keys form a regular group. ``order`` is ascending with nulls first; negate a numeric column
    to sort descending. Pass ``hot`` if the hot keys are known. With ``keep_slices``,
    :func:`slice_window` can be applied to the result without another shuffle.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if hot:
        sliced_df = _slice_hot_groups(df, hot, order, functions)
        carry_cols = {name: F.col("_carry")[name] for name in functions}
    else:
        sliced_df = _assign_single_slice(df, keys)
        carry_cols = dict.fromkeys(functions, F.lit(None))
    window = slice_window(keys, order)
    window_cols = [
        func.value(carry_cols[name], window).alias(name)
        for name, func in functions.items()
    ]
    return sliced_df.select(
        *df.columns, *window_cols, *([SLICE, TIE_BREAKER] if keep_slices else [])
    )


def with_sparse_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    functions: dict[str, GroupFunction],
) -> DataFrame:
    """Like :func:`with_group_windows`, optimized for wide rows with mostly unique ``keys``.

    Initially only key hashes are shuffled. If the duplicate hashes are small enough to broadcast,
    rows with a unique hash skip the shuffle and sort. Hash collisions are harmless: they only send
    extra rows through the window.
    """
    hashed_df = df.withColumn("_digest", digest(*keys))
    duplicate_counts_df = checkpoint(
        hashed_df.groupBy("_digest").count().filter(F.col("count") > 1)
    )
    (max_group_size,) = duplicate_counts_df.agg(F.zeroifnull(F.max("count"))).first()
    duplicate_hashes_df = duplicate_counts_df.drop("count")
    if not fits_broadcast(duplicate_hashes_df):
        return with_group_windows(
            df, keys, order, functions, find_hot_keys(df, keys, max_group_size)
        )

    duplicates_df, unique_df = (
        hashed_df.join(F.broadcast(duplicate_hashes_df), "_digest", how).drop("_digest")
        for how in ("left_semi", "left_anti")
    )
    hot = find_hot_keys(duplicates_df, keys, max_group_size)
    return with_group_windows(duplicates_df, keys, order, functions, hot).unionByName(
        unique_df.withColumns({name: func.alone for name, func in functions.items()})
    )


def slice_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window over one slice of a group, in the group's sort order."""
    return Window.partitionBy(SLICE, *keys).orderBy(*order, TIE_BREAKER)


def _assign_single_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Any slice ID works, but the key hash lets the sort separate groups without comparing keys.
    return df.withColumns({SLICE: F.hash(F.lit(0), *keys), TIE_BREAKER: F.lit(0)})


def _slice_hot_groups(
    df: DataFrame,
    hot: HotKeys,
    order: Sequence[Column | str],
    functions: dict[str, GroupFunction],
) -> DataFrame:
    """Add each row's slice ID and that slice's ``_carry``. Non-hot groups get a single slice."""
    tagged_df = hot.tag(df)
    non_hot_df = _assign_single_slice(
        tagged_df.filter(F.col(SPLIT_COUNT).isNull()), hot.columns
    )

    # The tie-breaker allows a slice boundary between identical rows. It is nondeterministic, so
    # checkpoint it to keep slice assignments consistent between the summaries and the rows.
    hot_df = tagged_df.filter(F.col(SPLIT_COUNT).isNotNull())
    hot_df = checkpoint(hot_df.withColumn(TIE_BREAKER, F.monotonically_increasing_id()))
    hot_df = _assign_slices(
        hot_df.withColumn(_SORT_KEY, F.struct(*order, TIE_BREAKER)), hot
    )

    carry_window = Window.partitionBy(HOT_KEY_ID).orderBy(SLICE)
    summary_cols = [
        func.summary(F.col(_SORT_KEY)).alias(name) for name, func in functions.items()
    ]
    carry_cols = [
        func.carry(F.col(name), carry_window).alias(name)
        for name, func in functions.items()
    ]
    # Safe to broadcast: one row per slice, and only a few slices per shuffle partition.
    carry_df = (
        hot_df.groupBy(HOT_KEY_ID, SLICE)
        .agg(*summary_cols)
        .select(HOT_KEY_ID, SLICE, F.struct(*carry_cols).alias("_carry"))
    )
    hot_df = hot_df.drop(_SORT_KEY).join(F.broadcast(carry_df), [HOT_KEY_ID, SLICE])
    return hot_df.unionByName(non_hot_df, allowMissingColumns=True)


def _assign_slices(hot_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Assign rows to slices, using evenly spaced sample rows as each group's range boundaries.

    A group gets at most two boundaries per split, or a few per shuffle partition overall, so they
    can be broadcast. The choice of boundaries only affects how evenly the slices are sized.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / hot.rows_per_share)
    stride = max(1, round(fraction * hot.rows_per_share))
    boundaries_df = checkpoint(
        hot_df.sample(fraction, seed=0)
        .select(HOT_KEY_ID, SPLIT_COUNT, F.col(_SORT_KEY).alias("cut"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(HOT_KEY_ID).orderBy("cut"))
        )
        .filter(
            (F.col("place") % stride == 0)
            & (F.col("place") <= 2 * stride * F.col(SPLIT_COUNT))
        )
        .groupBy(HOT_KEY_ID)
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
    )
    max_boundaries = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0] or 0

    # Binary search for the number of boundaries below the row's sort key, one projection per step.
    sliced_df = hot_df.join(F.broadcast(boundaries_df), HOT_KEY_ID, "left").withColumn(
        SLICE, F.lit(0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(SLICE) + 2**power
        is_above = F.get("_cuts", candidate - 1) < F.col(_SORT_KEY)
        sliced_df = sliced_df.withColumn(
            SLICE, F.when(is_above, candidate).otherwise(F.col(SLICE))
        )
    return sliced_df.drop("_cuts")


def balanced_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal sort keys to span partitions to reduce skew.

    A sort reads its input twice, first to sample it. Repartitioning beforehand lets both passes
    read the shuffle output instead of rescanning a much larger upstream table.
    """
    tagged_df = df.withColumn(TIE_BREAKER, F.spark_partition_id())
    return (
        tagged_df.repartition(*tagged_df.columns)
        .orderBy(*order, TIE_BREAKER)
        .drop(TIE_BREAKER)
    )
