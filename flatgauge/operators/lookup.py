"""Lookup joins for fitted statistics. Every broadcast and collect here is guarded by a size check."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatgauge.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
SALTS = 16


def collect_at_most(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect all rows to the driver. Raise `ValueError` rather than truncate if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {what}")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Using Arrow avoids starting a Python worker or a Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def _arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the byte length of variable-width values cast to string."""
    variable_width_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in variable_width_cols))
    ) + 8 * len(table.columns)


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on `keys`, keeping the join key columns from `rows`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, computed once and then joined to any number of large DataFrames.

    A small table is broadcast to avoid shuffling the large side. Otherwise it is checkpointed and the join is salted by
    input partition ID, which spreads skewed keys over several tasks.
    """

    table: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize the table and measure its size in one pass. Collect it only if it is small enough to broadcast."""
        observation = Observation()
        size_metrics = F.count("*").alias("n_rows"), F.sum(
            _estimate_row_bytes(table)
        ).alias("n_bytes")
        materialized_df = materialize(table.observe(observation, *size_metrics))
        if (
            observation.get["n_rows"] <= MAX_BROADCAST_ROWS
            and (observation.get["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
        ):
            return cls(
                table.sparkSession.createDataFrame(
                    materialized_df.toArrow(), table.schema
                ),
                list(keys),
                is_small=True,
            )
        return cls(materialized_df, list(keys), is_small=False)

    @classmethod
    def of_rows(
        cls,
        spark: SparkSession,
        rows: Iterable[Sequence],
        schema: str,
        keys: Sequence[str],
    ) -> "Lookup":
        """Create a lookup from driver-side rows, whose size can be measured without a Spark job."""
        table = _arrow_table(rows, StructType.fromDDL(schema))
        is_small = (
            table.num_rows <= MAX_BROADCAST_ROWS and table.nbytes <= MAX_BROADCAST_BYTES
        )
        df = spark.createDataFrame(table, schema)
        return cls(df if is_small else materialize(df), list(keys), is_small)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to `rows` using an `inner` or `left` join."""
        if not self.keys:
            return self._attach_constants(rows, how)
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.table), self.keys, how)
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % SALTS)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return join_null_safe(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _attach_constants(self, rows: DataFrame, how: str) -> DataFrame:
        lookup_rows = collect_at_most(self.table, 1, "row in a lookup without keys")
        values = lookup_rows[0].asDict() if lookup_rows else {}
        constants = {
            field.name: F.lit(values.get(field.name)).cast(field.dataType)
            for field in self.table.schema
        }
        return (
            rows if lookup_rows or how == "left" else rows.filter(F.lit(False))
        ).withColumns(constants)
