"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.llm.arrays import batch_slices, unpack
from rxsieve.sources.filesystem import qualified_path, write_file
from rxsieve.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

PORTION_BYTES = 2 << 20

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors even if it is only installed on the driver."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(__file__).parent.parent
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, package.name)}.zip"
        write_file(spark, path, buffer.getvalue())
        context.addPyFile(qualified_path(spark, path))
    _contexts_with_library.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the ``size`` integers that ``func`` produces per batch."""

    def sum_partition(batches: Batches) -> Batches:
        totals = sum(map(func, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "total": totals[indices]})

    by_cell = map_batches(df, sum_partition, "cell long, total long").groupBy("cell")
    summed = by_cell.agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    return totals


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = PORTION_BYTES
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` bytes in ``column``, or a single row."""
    for batch in batches:
        for rows in batch_slices(unpack(batch[column])[1], max_bytes):
            yield batch[rows]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = PORTION_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``batch_bytes`` of non-null texts at a time."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in batch_slices(unpack(texts)[1], batch_bytes)]
        )

    return text_udf
