"""Running totals and rankings that scale to groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatgauge.operators.lookup import join_null_safe
from flatgauge.sources.scratch import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of `weight` per group. `order_by` must have no ties within a group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned, and each partition is
    summed independently and offset by the group's total from the preceding partitions. The partitioned data is
    checkpointed because Spark samples the range boundaries and both steps must see the same partitioning.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # This window processes only one row per group and range partition.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(*keys, "_range", F.sum("_weight").over(offset_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: at most one group spans each boundary, so there are fewer offsets than partitions.
    joined_df = join_null_safe(
        partitioned_df, F.broadcast(offsets_df), [*keys, "_range"], "left"
    )
    return joined_df.withColumn(
        output_column, F.sum(weight).over(running_window) + F.zeroifnull("_carried")
    ).drop("_range", "_carried")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number`, without requiring a single-task sort per group."""
    return running_total(df, keys, order_by, F.lit(1), output_column)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked in `place`. Each task keeps only its local top `k` before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked in `place`. The unpartitioned window runs only after the limit."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
