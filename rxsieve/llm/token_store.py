"""Store a corpus as binary token files with Elias-Fano encoded document boundaries.

A store is a directory with this layout::

    shards/NAME.ids   raw token ids of consecutive documents, little-endian, 16 or 32 bits
    shards/NAME.idx   a header, then Elias-Fano encoded document boundaries and document ids
    manifest/         Parquet: each shard's name, sizes, doc_id range and offset in the corpus

Each task attempt writes to unique file names, and Spark commits the manifest last. Files from
failed attempts are therefore never read, and readers never see a partially written store.
"""

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.llm.arrays import lengths_to_offsets, pack, batch_slices
from rxsieve.llm.documents import doc_id, document_text
from rxsieve.llm.elias_fano import EliasFano
from rxsieve.llm.tasks import Batches, split_batches, map_batches
from rxsieve.llm.tokenizer import ID_TYPE, TOKENIZE_BATCH_BYTES, SharedTokenizer
from rxsieve.scaling.ordered import with_group_windows, running_sum
from rxsieve.sources.filesystem import count_entries, literal_path, qualified_path
from rxsieve.workspace import scratch_scope, scratch_table

# Fields: magic (format name and version), bytes per token id, null doc_id count, minimum doc_id.
_HEADER = struct.Struct("<8sIIq")
_MAGIC = b"RXTOKEF1"
_IDS_PER_READ = 1 << 20
_SHARD_SCHEMA = (
    "shard string, task int, shard_no int, n_documents long, n_tokens long,"
    " first_doc_id long, last_doc_id long"
)

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Shard:
    """Random-access reader for one shard of the store at ``path``; does not require Spark."""

    def __init__(self, path: str, name: str):
        self._files, store_dir = _resolve_filesystem(path)
        self._ids_file = f"{store_dir}/shards/{name}.ids"
        with self._files.open_input_file(f"{store_dir}/shards/{name}.idx") as file:
            index = io.BytesIO(file.read())
        magic, id_bytes, self._unnamed, self._first_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx is not the index of a token store")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, end)``, plus the last one's end offset."""
        return self._boundaries.take(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ``doc_id`` of documents ``[start, end)``. Null ids come first in a shard."""
        non_null_indices = np.arange(max(start, self._unnamed), end) - self._unnamed
        ids = self._doc_ids.take(non_null_indices).view(np.int64) + self._first_id
        return pa.concat_arrays(
            [pa.nulls(end - start - len(ids), pa.int64()), pa.array(ids)]
        )

    def token_ids(self, start: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of documents ``[start, end)``, reading only that range."""
        token_start, token_end = self._boundaries.take([start, end]).tolist()
        id_bytes = self._id_type.itemsize
        with self._files.open_input_file(self._ids_file) as file:
            content = file.read_at(
                (token_end - token_start) * id_bytes, token_start * id_bytes
            )
        return np.frombuffer(content, self._id_type, token_end - token_start)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Returns the manifest. ``path`` must be accessible through ``pyarrow.fs`` from every executor.
    Raises ``FileExistsError`` if it is not empty. Each shard holds up to about ``shard_tokens``
    tokens.

    Null texts are treated as empty and contain only ``end_id``. Null ids sort first; rows sharing
    an id are all stored, in an order determined by their texts. Extra columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    if count_entries(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    path = qualified_path(spark, path)
    tokenizer = SharedTokenizer(spark, tokenizer_file)

    def encode_batches(batches: Batches) -> Iterator[tuple[int, _EncodedBatch]]:
        tokens_written = 0
        for batch in split_batches(
            batches, "text", min(TOKENIZE_BATCH_BYTES, shard_tokens)
        ):
            token_ids, offsets = tokenizer.encode_documents(batch["text"], end_id)
            # Copy the ids, since a slice would keep the whole batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            yield tokens_written // shard_tokens, (doc_ids, token_ids, np.diff(offsets))
            tokens_written += len(token_ids)

    def write_partition(batches: Batches) -> Batches:
        for shard_no, shard_batches in groupby(
            encode_batches(batches), key=lambda pair: pair[0]
        ):
            yield _write_shard(
                path, shard_no, (encoded for _, encoded in shard_batches)
            )

    # Include the input partition id so that range partitioning can split identical rows.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_docs = (
        docs.select(doc_id(), document_text(), F.spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    with scratch_scope(spark):
        shards = scratch_table(map_batches(sorted_docs, write_partition, _SHARD_SCHEMA))
        running_total = {"through": running_sum(F.col("n_tokens"))}
        manifest = with_group_windows(shards, [], ["task", "shard_no"], running_total)
        manifest = manifest.withColumn("start", F.col("through") - F.col("n_tokens"))
        manifest.drop("task", "shard_no", "through").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def _write_shard(
    path: str, shard_no: int, batches: Iterable[_EncodedBatch]
) -> pa.RecordBatch:
    """Stream token ids to a new shard, write its index, and return one row of shard metadata."""
    filesystem, store_dir = _resolve_filesystem(path)
    filesystem.create_dir(f"{store_dir}/shards")
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{shard_no:04d}-{uuid.uuid4().hex}"

    doc_ids, lengths = [], []
    with filesystem.open_output_stream(f"{store_dir}/shards/{name}.ids") as file:
        for batch_doc_ids, token_ids, batch_lengths in batches:
            file.write(token_ids.tobytes())
            doc_ids.append(batch_doc_ids)
            lengths.append(batch_lengths)
    doc_ids = pa.concat_arrays(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))

    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with filesystem.open_output_stream(f"{store_dir}/shards/{name}.idx") as file:
        file.write(
            _HEADER.pack(_MAGIC, token_ids.itemsize, doc_ids.null_count, first_id)
        )
        file.write(EliasFano.encode(boundaries).to_bytes())
        file.write(
            EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    return pa.record_batch(
        {
            "shard": [name],
            "task": pa.array([partition_id], pa.int32()),
            "shard_no": pa.array([shard_no], pa.int32()),
            "n_documents": [len(doc_ids)],
            "n_tokens": boundaries[-1:],
            "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
            "last_doc_id": doc_ids[-1:],
        }
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard of the store at ``path``; ``start`` is its global token offset."""
    return spark.read.parquet(literal_path(f"{path}/manifest"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the
    end id, as little-endian unsigned 32-bit integers.
    """
    path = qualified_path(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard(path, entry["shard"])
            boundaries = shard.offsets(0, len(shard))
            for rows in batch_slices(boundaries, _IDS_PER_READ):
                offsets = boundaries[rows.start : rows.stop + 1]
                token_ids = shard.token_ids(rows.start, rows.stop).astype(ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(rows.start, rows.stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack(token_ids, offsets - offsets[0]),
                    }
                )

    # Spark only sees the small manifest, so repartition explicitly to get one task per shard.
    manifest = read_manifest(spark, path).select("shard", "start")
    shards = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
