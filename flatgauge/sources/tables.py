"""Readers for Parquet tables and for the portal's raw export."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flatgauge.domain import LISTING_ID
from flatgauge.operators.reshape import nan_to_null
from flatgauge.sources import files, schemas
from flatgauge.sources.listing_export import ParsedExport
from flatgauge.sources.listing_feed import VERSION_ORDER
from flatgauge.sources.versions import current_version

log = logging.getLogger(__name__)

# Candidate file names for the export within a directory, in order of preference.
EXPORT_NAMES = ("listings.parquet", "listings.csv")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    what: str = "table",
) -> DataFrame:
    """Read a plain or versioned Parquet table. `what` describes the table in the error raised if it is missing."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_version(spark, path, what))


def read_modelling_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the modelling table written by the preparation job."""
    return read_table(spark, path, schemas.MODELLING_TABLE, "modelling table")


def read_export(
    spark: SparkSession, path: str, file_names: Sequence[str] = EXPORT_NAMES
) -> DataFrame:
    """Read raw listings from Parquet or CSV, casting the stored columns to their declared types.

    Unlike `read_table`, this does not fill missing columns with nulls, so validation can detect them. `path` is the
    export itself or a directory containing one of `file_names`. Malformed CSV records are dropped and counted in a
    warning; the loading job also quarantines them. A Parquet value that cannot be cast raises an error. If the export
    has no ID column, a row hash is used as a surrogate key, so only identical rows count as duplicates.
    """
    path = next(
        (
            f"{path}/{name}"
            for name in file_names
            if files.exists(spark, f"{path}/{name}")
        ),
        path,
    )
    if path.endswith((".csv", ".csv.gz")):
        export = ParsedExport.read(spark, path)
        if fault_counts := {
            fault: count for fault, count in export.count_faults().items() if fault
        }:
            log.warning(
                "Left out %d faulty records of %s: %s",
                sum(fault_counts.values()),
                path,
                fault_counts,
            )
        return export.listings
    raw_df = read_table(spark, path, what="listings").drop(*VERSION_ORDER)
    declared_fields = [
        field for field in schemas.LISTINGS if field.name in raw_df.columns
    ]
    fields_to_cast = [
        field
        for field in declared_fields
        if field.dataType != raw_df.schema[field.name].dataType
    ]
    df = (nan_to_null(raw_df) if fields_to_cast else raw_df).withColumns(
        {field.name: _cast_to_declared_type(field) for field in fields_to_cast}
    )
    return (
        df
        if LISTING_ID in df.columns
        else df.withColumn(LISTING_ID, F.xxhash64(F.to_json(F.struct("*"))))
    )


def _cast_to_declared_type(field: StructField) -> Column:
    """Cast a column or raise. Integers are cast via double, as tools without nullable integers write them as `2.0`."""
    col = F.col(field.name)
    integral_col = F.when(col.try_cast("double") % 1 == 0, col.try_cast("double"))
    cast_col = (integral_col if field.dataType == schemas.INT else col).try_cast(
        field.dataType
    )
    error_message = F.concat(
        F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
        col.cast("string"),
    )
    return F.when(
        cast_col.isNull() & col.isNotNull(), F.raise_error(error_message)
    ).otherwise(cast_col)
