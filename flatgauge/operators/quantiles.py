"""Exact quantiles for arbitrarily large groups, computed in two scans.

Spark's `percentile` collects every distinct value of a group in one task. To avoid that, the first scan builds a
per-group histogram over fixed, narrow buckets, which identifies the buckets containing the target ranks and how many
values precede them. The second scan counts each distinct value in those buckets only (a few thousandths of the rows),
and the quantiles are derived from the cumulative counts. Both scans do most of their aggregation before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatgauge.functions.numbers import as_column
from flatgauge.operators.lookup import Lookup
from flatgauge.operators.ranking import running_total

# Number of buckets on each side of zero. Between 0.0001 and 10,000, the relative bucket width is at most 0.6%.
BUCKETS = 8192

# Maximum number of distinct values per group to sort in a single task.
MAX_TASK_VALUES = 1_000_000

# Accuracy of single-scan approximate quantiles. The relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500


@dataclass(frozen=True)
class Quantile:
    """The value at zero-based position share * (n - 1) in sorted order, with linear interpolation."""

    share: Fraction

    def position(self) -> tuple[str, str, str]:
        """Return the position's integer part, remainder and denominator as SQL over `n`. Integer math keeps it exact."""
        scaled = f"(n - 1) * {self.share.numerator}"
        denominator = str(self.share.denominator)
        return f"{scaled} div {denominator}", f"{scaled} % {denominator}", denominator


LOWER_QUARTILE, MEDIAN, UPPER_QUARTILE = (
    Quantile(Fraction(quarters, 4)) for quarters in (1, 2, 3)
)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, Column] | None = None,
    weight_column: str | None = None,
) -> DataFrame:
    """Compute the non-null count `n`, exact `quantiles` and any additional `aggregates` for each group.

    Values must be finite or null. A group without values has null quantiles. `df` is scanned twice, so materialize it
    first if it is expensive to compute. `weight_column` holds frequency weights for `n` and the quantiles only.
    """
    aggregates = aggregates or {}
    bucketed_df = df.withColumn("_value", as_column(value).cast("double")).withColumn(
        "_bucket", _bucket()
    )
    count = F.sum(weight_column) if weight_column else F.count("*")
    target_buckets = Lookup.of(
        _find_quantile_buckets(bucketed_df, keys, quantiles.values(), count),
        [*keys, "_bucket"],
    )

    # Null out values outside the target buckets so they aggregate to one row. A second grouping set covers the group.
    masked_df = target_buckets.attach(bucketed_df, "left").withColumn(
        "_value", F.expr("if(n IS NULL, NULL, _value)")
    )
    value_keys = [*keys, "n", "_skipped", "_value"]
    group_aggs = [
        F.when(F.grouping("_value") == 1, column).alias(name)
        for name, column in aggregates.items()
    ]
    grouped = (
        masked_df.groupingSets([value_keys, keys], *value_keys)
        if aggregates
        else masked_df.groupBy(*value_keys)
    )
    counts_df = grouped.agg(count.alias("_count"), *group_aggs)
    weight = F.expr("if(n IS NULL, 0, _count)")

    if target_buckets.table.filter(F.col("_to_sort") > MAX_TASK_VALUES).isEmpty():
        counts_df = counts_df.withColumn(
            "_reached", F.sum(weight).over(Window.partitionBy(*keys).orderBy("_value"))
        )
    else:
        counts_df = running_total(counts_df, keys, ["_value"], weight, "_reached")

    summary_df = counts_df.groupBy(*keys).agg(
        F.max(F.zeroifnull("n")).alias("n"),
        *[F.max(name).alias(name) for name in aggregates],
        *[
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )
    return summary_df.filter("n IS NOT NULL")


def _bucket() -> Column:
    """Map `_value` to a monotonically non-decreasing bucket index. Square roots are much cheaper than a logarithm."""
    return F.expr(
        f"int(signum(_value) * ({BUCKETS} - {BUCKETS} / (1 + sqrt(sqrt(abs(_value))))))"
    )


def _find_quantile_buckets(
    df: DataFrame, keys: Sequence[str], quantiles: Iterable[Quantile], count: Column
) -> DataFrame:
    """Return the buckets containing the two values that bracket each quantile, with the group's `n`.

    The windows run over bucket counts, so each has at most 2 * BUCKETS + 1 rows regardless of group size.
    `_to_sort` is an upper bound on the distinct values in the target buckets up to and including the current one.
    `_skipped` is the number of values in the preceding non-target buckets.
    """
    lower_ranks = ", ".join(quantile.position()[0] for quantile in quantiles)
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.filter("_value IS NOT NULL")
        .groupBy(*keys, "_bucket")
        .agg(
            count.alias("count"),
            F.expr("if(min(_value) = max(_value), 1, count(*)) AS _distinct"),
        )
        .withColumns(
            {
                "_reached": F.sum("count").over(running_window),
                "n": F.sum("count").over(group_window),
            }
        )
        .filter(
            f"exists(array({lower_ranks}), whole -> whole < _reached AND _reached - count <= whole + 1)"
        )
        .withColumns(
            {
                "_kept": F.sum("count").over(running_window),
                "_to_sort": F.sum("_distinct").over(running_window),
            }
        )
        .select(
            *keys, "_bucket", "n", "_to_sort", F.expr("_reached - _kept AS _skipped")
        )
    )


def _interpolate_quantile(quantile: Quantile) -> Column:
    lower_rank, numerator, denominator = quantile.position()
    lower, upper = (
        f"min(if(_skipped + _reached > {lower_rank} + {offset}, _value, NULL))"
        for offset in (0, 1)
    )
    return F.expr(
        f"coalesce({lower} + ({upper} - {lower}) * max({numerator}) / max({denominator}), {lower})"
    )
