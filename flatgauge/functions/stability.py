"""The population stability index (PSI) between two histograms over the same bins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatgauge.functions.numbers import sum_columns, as_column, null_as_false

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_PROPORTION = 1e-4

# Conventional PSI thresholds: stable below the first, shifted at or above the second.
PSI_MODERATE_THRESHOLD = 0.1
PSI_SHIFTED_THRESHOLD = 0.25


def bin_index(value: Column | str, edges: Column | str, max_edges: int) -> Column:
    """Return the zero-based index of the value's left-closed bin. Unrolled to stay in whole-stage codegen."""
    value = as_column(value)
    return sum_columns(
        null_as_false(F.get(edges, position) <= value).cast("int")
        for position in range(max_edges)
    )


def normalise_counts(counts: Column | str, total: Column | str) -> Column:
    """Convert an array of counts to proportions of `total`."""
    return F.transform(counts, lambda count: count / as_column(total))


def population_stability_index(expected_dist: Column, actual_dist: Column) -> Column:
    """Compute PSI as the sum over bins of (a - e) * ln(a / e), for actual and expected proportions a and e."""

    def bin_psi(expected: Column, actual: Column) -> Column:
        expected = F.greatest(expected, F.lit(MIN_PROPORTION))
        actual = F.greatest(actual, F.lit(MIN_PROPORTION))
        return (actual - expected) * F.log(actual / expected)

    return F.aggregate(
        F.zip_with(expected_dist, actual_dist, bin_psi),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def classify_drift(psi: Column | str) -> Column:
    """Classify a PSI value as `STABLE`, `MODERATE` or `SHIFTED`."""
    psi = as_column(psi)
    return (
        F.when(psi < PSI_MODERATE_THRESHOLD, "STABLE")
        .when(psi < PSI_SHIFTED_THRESHOLD, "MODERATE")
        .otherwise("SHIFTED")
    )
