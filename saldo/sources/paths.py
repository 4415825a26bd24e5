"""Path and file utilities for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _list_status(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's entry names, a file's own name, or an empty list for a missing path."""
    return [status.getPath().getName() for status in _list_status(spark, path)]


def is_empty(spark: SparkSession, directory: str) -> bool:
    return len(_list_status(spark, directory)) == 0


class DataFile(NamedTuple):
    """Data file metadata. ``uri`` is ``path`` in the format used by ``_metadata.file_path``."""

    path: str
    uri: str
    size: int
    modified_millis: int


def list_data_files(spark: SparkSession, pattern: str) -> Iterator[DataFile]:
    """Yield the files matching a path or glob, and those directly inside matching directories.

    Hidden files are skipped, as in Spark. Raises ``FileNotFoundError`` if nothing matches.
    """
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(pattern)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for match in matches:
        for status in (
            fs.listStatus(match.getPath()) if match.isDirectory() else [match]
        ):
            path = status.getPath().toString()
            if not posixpath.basename(path).startswith(("_", ".")) and status.isFile():
                uri = path_class(path).toUri().toString()
                yield DataFile(path, uri, status.getLen(), status.getModificationTime())


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete it on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/work-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    succeeded = False
    try:
        yield hadoop_path.toString()
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            fs.delete(hadoop_path, True)


@contextmanager
def finished_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to ``path`` and rename it to ``path`` if the block succeeds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = hadoop_path.suffix(f".unfinished-{uuid.uuid4().hex[:12]}")
    yield staging_path.toString()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{staging_path.toString()} could not become {path}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically publish ``text`` at ``path`` if absent. Only the winning writer gets ``True``."""
    # Rename a directory: it never replaces a non-empty one, whereas a file rename may overwrite.
    writer_id = uuid.uuid4().hex
    write_new_file(spark, f"{path}.{writer_id}/text", f"{writer_id}\n{text}".encode())
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.rename(hadoop_path.suffix(f".{writer_id}"), hadoop_path)
    return read_text(spark, f"{path}/text").startswith(writer_id)


def read_published(spark: SparkSession, path: str) -> str:
    return read_text(spark, f"{path}/text").partition("\n")[2]
