"""An append-only set of line hashes, stored as sorted runs with LSM-style compaction."""

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.sources import files
from flatgauge.sources.versions import new_version, published_versions

RUN_SCHEMA = "line_hash binary, doc_id long"
MANIFEST_FILE = "runs.json"


@dataclass
class LineRuns:
    """An index from each line hash seen so far to the first document that contained it.

    A run is a Parquet table bucketed and sorted by hash, and no two runs share a hash. All runs use the same bucketing,
    so lookups and compactions are bucketed sort-merge joins that never shuffle stored data. Each batch adds a run to
    level 0, and two runs on one level are compacted into a single run on the next. The number of runs checked per batch
    is therefore logarithmic in the number of batches. Run files are immutable and never deleted.
    """

    spark: SparkSession
    folder: str
    n_buckets: int
    levels: list[list[str]] = field(default_factory=lambda: [[]])

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, n_buckets: int | None = None
    ) -> "LineRuns":
        """Load the latest manifest in `folder`, or create an empty index if there is none.

        A new index defaults to one bucket per shuffle partition.
        """
        versions = published_versions(spark, f"{folder}/manifest")
        if versions:
            return cls(
                spark,
                folder,
                **json.loads(files.read_text(spark, f"{versions[-1]}/{MANIFEST_FILE}")),
            )
        return cls(
            spark,
            folder,
            n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def save(self) -> None:
        """Commit the batches added so far by publishing a new manifest.

        Call this only after their results are persisted; uncommitted batches can be reprocessed.
        """
        manifest = json.dumps({"n_buckets": self.n_buckets, "levels": self.levels})
        with new_version(self.spark, f"{self.folder}/manifest") as version_path:
            files.write_text(self.spark, f"{version_path}/{MANIFEST_FILE}", manifest)

    def add(self, batch: DataFrame) -> DataFrame:
        """Insert and return the rows whose hash is not yet indexed. `batch` must have one row per `line_hash`."""
        self._compact()
        new_hashes = batch.repartition(self.n_buckets, "line_hash")
        for run_name in (run_name for level in self.levels for run_name in level):
            new_hashes = new_hashes.join(
                self._read(run_name).select("line_hash").hint("merge"),
                "line_hash",
                "left_anti",
            )
        self.levels[0].append(self._write(new_hashes))
        return self._read(self.levels[0][-1])

    def _compact(self) -> None:
        for level_idx, level in enumerate(self.levels):
            if len(level) == 2:
                older, newer = map(self._read, level)
                joined = older.join(newer.hint("merge"), "line_hash", "full")
                merged_run = self._write(
                    joined.select(
                        "line_hash",
                        F.coalesce(older.doc_id, newer.doc_id).alias("doc_id"),
                    )
                )
                if level_idx + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level_idx + 1].append(merged_run)
                level.clear()

    def _write(self, df: DataFrame) -> str:
        """Write `df` as a new run and return its name.

        Spark stores bucketing metadata in the catalog, so a run is temporarily registered as an external table while
        it is written or opened.
        """
        run_name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            df.select("line_hash", "doc_id")
            .write.bucketBy(self.n_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(
            run_name,
            "parquet",
            path=files.qualify_path(self.spark, f"{self.folder}/{run_name}"),
        )
        self.spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        location = (
            files.qualify_path(self.spark, f"{self.folder}/{run_name}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {run_name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(run_name)
        finally:
            self.spark.sql(f"DROP TABLE {run_name}")
