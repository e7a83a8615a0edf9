"""Leave-one-group-out baselines, computed for all groups at once without replicating the table per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.operators.lookup import Lookup
from flatgauge.operators.ranking import running_total
from flatgauge.sources.scratch import materialize

# Bucket size for the range join that matches positions in the sorted table to their values.
PAGE = 4096


def leave_one_out_baselines(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Per non-null group, compute the mean and exact median of all other rows, and their MAE on the held-out group.

    Rows are ranked only once. The global position of the k-th smallest training row is k plus the number of held-out
    rows before it, which are the held-out rows preceded by fewer than k training rows.
    """
    cells = df.groupBy(group_col, F.col(value).alias("_value")).agg(
        F.count("*").alias("_count")
    )
    count = F.col("_count")
    cells = running_total(cells, [], ["_value", group_col], count, "_end")
    cells = materialize(
        running_total(cells, [group_col], ["_value"], count, "_own_end")
    )
    n_rows, value_sum = cells.agg(F.sum(count), F.sum(F.col("_value") * count)).first()

    holdout_df = cells.filter(F.col(group_col).isNotNull())
    n_train = (n_rows or 0) - F.sum(count)
    train_mean = F.try_divide(
        (value_sum or 0.0) - F.sum(F.col("_value") * count), n_train
    )
    train_stats_df = holdout_df.groupBy(group_col).agg(
        n_train.alias("n_train"), train_mean.alias("train_mean")
    )
    holdout_df = Lookup.of(
        train_stats_df.filter(F.col("n_train") > 0), [group_col]
    ).attach(holdout_df)

    def to_global_position(rank: Column) -> Column:
        return rank + F.sum(
            F.when(F.col("_end") - F.col("_own_end") < rank, count).otherwise(0)
        )

    median_positions = [
        to_global_position(F.floor((F.col("n_train") + offset) / 2))
        for offset in (1, 2)
    ]
    positions_df = holdout_df.groupBy(group_col, "n_train").agg(
        F.explode(F.array(*median_positions)).alias("_position")
    )
    medians_df = (
        _lookup_values_by_position(positions_df, cells.drop(group_col))
        .groupBy(group_col)
        .agg(F.avg("_value").alias("train_median"))
    )

    def mae(baseline_col: str) -> Column:
        return F.sum(F.abs(F.col("_value") - F.col(baseline_col)) * count) / F.sum(
            count
        )

    return (
        Lookup.of(medians_df, [group_col])
        .attach(holdout_df)
        .groupBy(group_col, "n_train", "train_mean", "train_median")
        .agg(
            F.sum(count).alias("n_test"),
            mae("train_mean").alias("mae_mean"),
            mae("train_median").alias("mae_median"),
        )
        .select(
            group_col,
            "n_train",
            "n_test",
            "train_mean",
            "train_median",
            "mae_mean",
            "mae_median",
        )
    )


def _lookup_values_by_position(positions_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Match each `_position` to the value-count row whose range contains it, using a bucketed range join."""
    range_start = F.col("_end") - F.col("_count") + 1
    range_end = F.col("_end")
    bucketed_ranges_df = cells.withColumn(
        "_page",
        F.explode(F.sequence(F.floor(range_start / PAGE), F.floor(range_end / PAGE))),
    )
    bucketed_positions_df = positions_df.withColumn(
        "_page", F.floor(F.col("_position") / PAGE)
    )
    return bucketed_positions_df.join(bucketed_ranges_df, "_page").filter(
        F.col("_position").between(range_start, range_end)
    )
