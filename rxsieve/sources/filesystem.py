"""File utilities built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with scheme and host, so it resolves the same way on every machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_folder_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder created by this run for deletion when the Spark application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _matches(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_path(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files and folders under ``folder`` that match the glob ``pattern``."""
    return len(_matches(spark, folder, pattern))


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the files and folders in ``folder`` that match the glob ``pattern``."""
    return [entry.getPath().getName() for entry in _matches(spark, folder, pattern)]


def find_entry_with_prefix(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Scan ``folder`` lazily and return an entry name that starts with ``prefix``, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (name := entries.next().getPath().getName()).startswith(prefix):
            return name
    return None


def walk_files(
    spark: SparkSession, folder: str, exclude: Callable[[str], object]
) -> Iterator[str]:
    """Yield relative file paths under ``folder``, skipping entries whose name matches ``exclude``.

    Spark's own listing would silently omit empty files and names that start with _ or a dot.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    stack = [(hadoop_path, "")]
    while stack:
        hadoop_path, prefix = stack.pop()
        for entry in fs.listStatus(hadoop_path):
            path = entry.getPath()
            if exclude(name := path.getName()):
                continue
            if entry.isDirectory():
                stack.append((path, f"{prefix}{name}/"))
            else:
                yield prefix + name


def is_hidden(path: str) -> bool:
    """Return whether Spark readers may skip this file because of its name."""
    return path.rpartition("/")[2].startswith(("_", "."))


def mount_visible_paths(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return a non-hidden alias for each of ``paths``, and the reader options the aliases need.

    The aliases are Hadoop ViewFs mount points, so no file is copied or renamed.
    """
    mount_table = f"rxsieve-{uuid.uuid4().hex}"
    mount_urls, options = [], {}
    for index, path in enumerate(paths):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        # Keep the file extension, since readers infer the compression codec from it.
        name = str(index) + "".join(re.findall(r"\.[a-z0-9]+\Z", path))
        target = fs.makeQualified(hadoop_path).toUri().toString()
        options[f"fs.viewfs.mounttable.{mount_table}.link./{name}"] = target
        mount_urls.append(f"viewfs://{mount_table}/{name}")
    return mount_urls, options


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the tables directly under ``folder`` that have a ``_SUCCESS`` marker."""
    markers = _matches(spark, folder, "*/_SUCCESS")
    return sorted(marker.getPath().getParent().getName() for marker in markers)
