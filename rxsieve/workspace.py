"""Checkpoints and scratch tables in shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rxsieve.sources.filesystem import remove_folder, remove_folder_at_exit

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    A local session without the setting gets a temporary folder that lasts until Python exits.
    On a cluster the setting is required, since a temporary folder would be on one machine only.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="rxsieve-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as a Parquet table.

    This enables column pruning and gives the optimizer accurate size statistics. Iterative jobs
    need those, because size estimates propagated through checkpoints square with each join.
    The table is removed when the enclosing :func:`scratch_scope` exits, or at application exit
    if there is no scope.
    """
    return _store(df, _scope_folder.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables created inside the block when it exits."""
    folder = new_scratch_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_folder(spark, folder)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to a scratch table and remove its intermediate tables."""
    parent_scope = _scope_folder.get()
    with scratch_scope(spark):
        return _store(compute(), parent_scope)


def _store(df: DataFrame, scope: str | None) -> DataFrame:
    spark = df.sparkSession
    path = (
        new_scratch_path(spark, "scratch")
        if scope is None
        else f"{scope}/{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    if scope is None:
        remove_folder_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
