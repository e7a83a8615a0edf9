"""Shared streaming helpers for file sources and restartable queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flatgauge.operators.lookup import local_frame
from flatgauge.session import overriding
from flatgauge.sources import files

# Input size limit per micro-batch, so that a backlog is processed in bounded batches.
BATCH_BYTES = 64 * 2**30

# On a mounted file system, Spark's default checkpoint file manager spawns a dozen shell commands per file; a
# plain rename is atomic there.
LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory or a single file as a stream. Files are processed regardless of their age."""
    if files.is_file(spark, files.require_path(spark, path, "stream input")):
        # The file source accepts only directories and globs, so convert the file name to a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {
        "maxBytesPerTrigger": BATCH_BYTES,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(path)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` on every micro-batch, checkpointing alongside the data in `output`.

    Streaming aggregations should set `state_partitions`. Each state partition writes files in every batch, so choose
    the count based on state size rather than input size; the input is partially aggregated before the shuffle.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/progress"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # A query copies the session configuration when it starts.
    with overriding(
        spark, conf | (LOCAL_CHECKPOINTS if files.is_local(spark, output) else {})
    ):
        return writer.foreachBatch(write_batch).trigger(**trigger).start()


def batch_name(batch_id: int) -> str:
    """Return the part name for a batch in an append-only output. Names sort in batch order."""
    return f"batch-{batch_id:012d}"


def read_parts(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else local_frame(spark, [], schema)
    )
