"""Prediction intervals that are symmetric in ln(1 + rent), so that they widen with the rent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatgauge.functions.numbers import as_column, finite_or_null

# Tolerance in euros for coverage checks, to allow for rounding error in the interval bounds.
COVERAGE_TOLERANCE = 1e-6


def log_error(actual: Column | str, predicted: Column | str) -> Column:
    """Return the absolute error in ln(1 + rent), the nonconformity score used to calibrate intervals."""
    return F.abs(F.log1p(actual) - F.log1p(predicted))


def interval_bounds(
    predicted: Column | str, half_width: Column | float | None
) -> dict[str, Column]:
    """Return `interval_low` and `interval_high` for a prediction. Both are null if `half_width` is missing."""
    shifted = as_column(predicted) + 1
    half_width = F.lit(half_width).cast("double")
    return {
        "interval_low": shifted * F.exp(-half_width) - 1,
        "interval_high": shifted * F.exp(half_width) - 1,
    }


def is_covered(actual: Column | str) -> Column:
    """Return whether the rent is between `interval_low` and `interval_high`, or null if it is not finite."""
    return finite_or_null(actual).between(
        F.col("interval_low") - COVERAGE_TOLERANCE,
        F.col("interval_high") + COVERAGE_TOLERANCE,
    )
