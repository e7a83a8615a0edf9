"""Versioned outputs with atomic commits.

An output is a directory of numbered versions. A writer commits a new version by adding a marker file once all data is
written; readers use the latest committed version. A crash therefore never exposes partial output, a job can read the
table it overwrites, and earlier versions remain available until the storage retention policy removes them. For readers
outside this library, the `_CURRENT` file in the output directory contains the name of the current version.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flatgauge.sources import files

log = logging.getLogger(__name__)

MARKER, POINTER = "_PUBLISHED", "_CURRENT"
VERSION_DIGITS = 8
VERSION_PATTERN = "v" + "[0-9]" * VERSION_DIGITS


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version of `output` if the block succeeds."""
    existing_versions = files.glob_paths(spark, f"{output}/{VERSION_PATTERN}")
    version = (
        int(existing_versions[-1][-VERSION_DIGITS:]) + 1 if existing_versions else 1
    )
    version_dir = f"{output}/{_version_name(version)}"
    yield version_dir
    files.write_text(spark, f"{version_dir}/{MARKER}", "")
    files.overwrite_text(spark, f"{output}/{POINTER}", _version_name(version))
    log.info("Published %s", version_dir)


def _version_name(version: int) -> str:
    return f"v{version:0{VERSION_DIGITS}d}"


def published_versions(spark: SparkSession, output: str) -> list[str]:
    """List the committed version directories, oldest first. `output` may be a glob pattern."""
    return [
        path.removesuffix(f"/{MARKER}")
        for path in files.glob_paths(spark, f"{output}/{VERSION_PATTERN}/{MARKER}")
    ]


def current_version(spark: SparkSession, path: str, what: str) -> str:
    """Resolve `path` to its latest committed version, or return it unchanged if it is unversioned."""
    committed_versions = published_versions(
        spark, files.require_path(spark, path, what)
    )
    if committed_versions:
        return committed_versions[-1]
    if files.glob_paths(spark, f"{path}/{VERSION_PATTERN}"):
        raise FileNotFoundError(f"No finished {what} found at {path}")
    return path


def publish(df: DataFrame, output: str) -> DataFrame:
    """Atomically replace the Parquet table at `output` and return a DataFrame that reads the new version."""
    spark = df.sparkSession
    with new_version(spark, output) as version_dir:
        df.write.parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)


@contextmanager
def new_part(spark: SparkSession, output: str, part: str) -> Iterator[str]:
    """Yield a staging directory and commit it as `part` of an append-only output if the block succeeds.

    The staging directory's name starts with an underscore, which hides it from streaming readers of the output.
    """
    staging_dir = f"{output}/{part}/_attempt-{uuid.uuid4().hex}"
    yield staging_dir
    files.write_text(spark, f"{staging_dir}/{MARKER}", "")
    files.rename(spark, staging_dir, f"{output}/{part}/{_version_name(1)}")


def find_committed_part(spark: SparkSession, output: str, part: str) -> str | None:
    """Return the directory of `part` in an append-only output, or None if it has not been committed."""
    return max(published_versions(spark, f"{output}/{part}"), default=None)


def append_once(
    df: DataFrame, output: str, part: str, file_format: str = "parquet"
) -> DataFrame:
    """Append `df` as `part` unless it is already committed, making retries idempotent. Return the stored part."""
    spark = df.sparkSession
    if not find_committed_part(spark, output, part):
        with new_part(spark, output, part) as staging_dir:
            df.write.format(file_format).save(staging_dir)
    return (
        spark.read.schema(df.schema)
        .format(file_format)
        .load(find_committed_part(spark, output, part))
    )


def appended_parts(spark: SparkSession, output: str) -> dict[str, str]:
    """Map each committed part of an append-only output to its directory, sorted by part name."""
    return {
        part_dir.split("/")[-2]: part_dir
        for part_dir in published_versions(spark, f"{output}/*")
    }


def read_appended(spark: SparkSession, output: str, what: str = "table") -> DataFrame:
    """Read all committed Parquet parts of an append-only output."""
    parts = appended_parts(spark, output)
    if not parts:
        raise FileNotFoundError(f"No {what} found at {output}")
    return spark.read.parquet(*parts.values())
