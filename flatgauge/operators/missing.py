"""Impute or drop missing values. Numeric values are missing if null or non-finite; text values only if null."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import UNKNOWN
from flatgauge.functions.numbers import finite_or_null, null_as_false, is_finite
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.operators.reshape import melt, melt_numbers
from flatgauge.session import run_concurrently


@dataclass(frozen=True)
class FittedImputer:
    """Per-column fill values (None if no value could be fitted) and missing value counts."""

    numbers: dict[str, float | None]
    texts: dict[str, str | None]
    n_missing: dict[str, int]

    @property
    def n_filled(self) -> dict[str, int]:
        """Number of values per column that `transform` imputes in the DataFrame used for fitting."""
        fill_values = self.numbers | self.texts
        return {
            name: 0 if fill_values[name] is None else count
            for name, count in self.n_missing.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Numeric columns are cast to double, since a mean or median may be fractional."""
        imputed_cols = {
            name: F.coalesce(finite_or_null(name).cast("double"), F.lit(fill))
            for name, fill in self.numbers.items()
        }
        return df.withColumns(
            imputed_cols
            | {name: F.coalesce(name, F.lit(fill)) for name, fill in self.texts.items()}
        )


def _n_missing() -> Column:
    return F.count_if(F.col("value").isNull())


def _median_fill_values(values: DataFrame) -> DataFrame:
    return summarize(
        values, ["feature"], "value", {"fill": MEDIAN}, {"n_missing": _n_missing()}
    )


def _mean_fill_values(values: DataFrame) -> DataFrame:
    return values.groupBy("feature").agg(
        F.avg("value").alias("fill"), _n_missing().alias("n_missing")
    )


def _mode_fill_values(values: DataFrame) -> DataFrame:
    is_missing = F.col("value").isNull()
    count = F.col("count")
    mode = F.min_by("value", F.struct(is_missing, -count, "value"))
    n_missing = F.sum(F.when(is_missing, count).otherwise(0))
    counts_df = values.groupBy("feature", "value").count()
    return counts_df.groupBy("feature").agg(
        mode.alias("fill"), n_missing.alias("n_missing")
    )


def _unknown_fill_values(values: DataFrame) -> DataFrame:
    return values.groupBy("feature").agg(
        F.lit(UNKNOWN).alias("fill"), _n_missing().alias("n_missing")
    )


NUMBER_STRATEGIES = {"median": _median_fill_values, "mean": _mean_fill_values}
TEXT_STRATEGIES = {"mode": _mode_fill_values, "unknown": _unknown_fill_values}


def fit_imputer(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    numeric_strategy: str = "median",
    text_strategy: str = "mode",
) -> FittedImputer:
    """Fit a fill value per column: the exact `median` or `mean` if numeric, the `mode` or constant `unknown` if text.

    Ties for the mode resolve to the first value in code point order.
    """
    for strategy, supported in (
        (numeric_strategy, NUMBER_STRATEGIES),
        (text_strategy, TEXT_STRATEGIES),
    ):
        if strategy not in supported:
            raise ValueError(
                f"Unknown strategy {strategy!r}; use one of {', '.join(supported)}"
            )
    numeric_rows, text_rows = run_concurrently(
        df.sparkSession,
        lambda: (
            NUMBER_STRATEGIES[numeric_strategy](
                melt_numbers(df, numeric_cols)
            ).collect()
            if numeric_cols
            else []
        ),
        lambda: (
            TEXT_STRATEGIES[text_strategy](melt(df, text_cols)).collect()
            if text_cols
            else []
        ),
    )
    fill_values = {row.feature: row.fill for row in numeric_rows + text_rows}
    n_missing = {row.feature: row.n_missing for row in numeric_rows + text_rows}
    return FittedImputer(
        numbers={name: fill_values.get(name) for name in numeric_cols},
        texts={name: fill_values.get(name) for name in text_cols},
        n_missing={
            name: n_missing.get(name, 0) for name in (*numeric_cols, *text_cols)
        },
    )


def _non_missing_conditions(
    numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> dict[str, Column]:
    return {name: is_finite(name) for name in numeric_cols} | {
        name: F.col(name).isNotNull() for name in text_cols
    }


def drop_incomplete(
    df: DataFrame, numeric_cols: Sequence[str] = (), text_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.filter(
        reduce(
            and_, _non_missing_conditions(numeric_cols, text_cols).values(), F.lit(True)
        )
    )


def count_incomplete(
    df: DataFrame, numeric_cols: Sequence[str] = (), text_cols: Sequence[str] = ()
) -> dict[str, int]:
    """Count the rows that `drop_incomplete` would remove, attributing each to its first column with a missing value."""
    conditions = _non_missing_conditions(numeric_cols, text_cols)
    first_missing_col = F.coalesce(
        *[
            F.when(~null_as_false(is_present), name)
            for name, is_present in conditions.items()
        ],
        F.lit(None),
    )
    dropped_counts = dict(df.groupBy(first_missing_col).count().collect())
    return {name: dropped_counts.get(name, 0) for name in conditions}
