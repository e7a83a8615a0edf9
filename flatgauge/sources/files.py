"""File utilities for any Hadoop-compatible file system. None of them delete files."""

from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system rather than on HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, resolving relative paths against the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return `path` if it exists; otherwise raise `FileNotFoundError`, with `what` naming the missing resource."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} found at {path}")
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a new UTF-8 file. Fails if the file already exists."""
    _write(spark, path, text, overwrite=False)


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small UTF-8 file, overwriting it if it exists."""
    _write(spark, path, text, overwrite=True)


def _write(spark: SparkSession, path: str, text: str, overwrite: bool) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def concatenate(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Stream the files in `parts`, in order, into a new file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _resolve_hadoop_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. Raises `OSError` if `new_path` already exists or the rename fails."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}")
