"""Train/test split strategies.

Every split resolves to a row-level predicate, so applying it is a projection with no join or shuffle. Assignments are
deterministic regardless of row order, partitioning or recomputation after an executor failure.
"""

import datetime
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import (
    CALIBRATION_SEED,
    DISTRICT,
    LISTING_ID,
    POSTAL_CODE,
    SEED,
    TEST_FRACTION,
)
from flatgauge.functions.numbers import as_fraction, null_as_false
from flatgauge.operators.quantiles import Quantile, summarize
from flatgauge.operators.reshape import explode_records, text_columns
from flatgauge.sources.scratch import materialize

SIDE = "side"
TRAIN = "train"
CALIBRATION = "calibration"
TEST = "test"

# Sampling resolves this many leading bits of the cutoff hash per scan, until a small top-k query can find the cutoff.
BITS_PER_SCAN = 10
MAX_TOP_K = 10_000

# Maximum number of available locations to list in an error message.
MAX_PLACES_SHOWN = 100


def draw(keys: DataFrame, column: str, fraction: Fraction | float, seed: int) -> Column:
    """Build a predicate that samples exactly ceil(fraction * n) of the n distinct keys in `keys`. Null counts as a key.

    Keys are ordered by a seeded hash, so the sample is uniform, and the predicate uses the last sampled key as its
    cutoff. That key is found by counting hash prefixes, which avoids a global sort.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The share to hold out must lie between 0 and 1, not {fraction}"
        )
    key_hash = F.xxhash64(F.lit(seed), F.col(column).isNull(), column)
    sort_key = F.struct(key_hash.alias("ticket"), F.col(column).alias("key"))
    n_remaining = None
    for shift in range(64 - BITS_PER_SCAN, 0, -BITS_PER_SCAN):
        buckets = sorted(keys.groupBy(F.shiftright(key_hash, shift)).count().collect())
        if not buckets:
            return F.lit(False)
        n_remaining = n_remaining or math.ceil(
            as_fraction(fraction) * sum(size for _, size in buckets)
        )
        for prefix, size in buckets:
            if n_remaining <= size:
                keys = keys.filter(F.shiftright(key_hash, shift) == prefix)
                break
            n_remaining -= size
        if n_remaining <= MAX_TOP_K:
            break
    cutoff = (
        keys.select(sort_key.alias("rank")).orderBy("rank").take(n_remaining)[-1].rank
    )
    key_type = keys.schema[column].dataType
    cutoff_hash = F.lit(cutoff.ticket).cast("long")
    cutoff_key = F.lit(cutoff.key).cast(key_type)
    return sort_key <= F.struct(cutoff_hash.alias("ticket"), cutoff_key.alias("key"))


def with_split_label(df: DataFrame, is_test: Column) -> DataFrame:
    """Add the split label `side`: `test` where `is_test` is true, otherwise `train`."""
    return df.withColumn(SIDE, F.when(is_test, TEST).otherwise(TRAIN))


class Split(ABC):
    """Base class for strategies that select test rows based on one column."""

    column: str

    def is_test(self, df: DataFrame) -> Column:
        """Return the predicate that selects the test rows of `df`. It never evaluates to null."""
        if self.column not in df.columns:
            raise ValueError(
                f"Cannot split by {self.column}: the columns are {', '.join(df.columns)}"
            )
        return null_as_false(self._condition(df))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the split label `side`, raising an error if the test set is empty."""
        is_test = self.is_test(df)
        self._check(df, is_test)
        return with_split_label(df, is_test)

    @abstractmethod
    def _condition(self, df: DataFrame) -> Column: ...

    def _check(self, df: DataFrame, is_test: Column) -> None:
        if df.filter(is_test).isEmpty():
            raise ValueError(f"{self} leaves no test rows")


@dataclass(frozen=True)
class GroupedSplit(Split):
    """Hold out all rows for a fraction of a column's distinct values, to measure the error on unseen locations."""

    column: str = POSTAL_CODE
    test_share: Fraction | float = TEST_FRACTION
    seed: int = SEED

    def _condition(self, df: DataFrame) -> Column:
        return draw(
            materialize(df.select(self.column).distinct()),
            self.column,
            self.test_share,
            self.seed,
        )

    def _check(self, df: DataFrame, is_test: Column) -> None:
        """Skip the check: the sample size is rounded up, so non-empty input always yields test rows."""


@dataclass(frozen=True)
class RandomSplit(GroupedSplit):
    """Hold out an exact fraction of the listings. Duplicates of a listing count once and get the same split label.

    If the IDs are known to be unique, set `may_repeat=False` to skip the deduplication shuffle.
    """

    column: str = LISTING_ID
    may_repeat: bool = True

    def _condition(self, df: DataFrame) -> Column:
        return (
            super()._condition(df)
            if self.may_repeat
            else draw(df, self.column, self.test_share, self.seed)
        )


@dataclass(frozen=True)
class SpatialSplit(Split):
    """Hold out the given locations, matched by exact name. Rows with a null location go to the training set."""

    places: Sequence[str]
    column: str = DISTRICT

    def _condition(self, df: DataFrame) -> Column:
        return F.col(self.column).isin(list(self.places))

    def _check(self, df: DataFrame, is_test: Column) -> None:
        if df.filter(is_test).isEmpty():
            available = (
                df.select(self.column)
                .dropna()
                .distinct()
                .orderBy(self.column)
                .take(MAX_PLACES_SHOWN + 1)
            )
            preview = [location for (location,) in available[:MAX_PLACES_SHOWN]]
            suffix = " and more" if len(available) > MAX_PLACES_SHOWN else ""
            raise ValueError(
                f"{self} leaves no test rows; available: {preview}{suffix}"
            )


@dataclass(frozen=True)
class TemporalSplit(Split):
    """Hold out rows dated on or after `test_start` (YYYY-MM-DD) or, if it is unset, the latest `test_share` of rows.

    Null dates go to the training set. Strings are parsed with `date_format` (default ISO); malformed ones raise an error.
    """

    test_start: str | None = None
    test_share: Fraction | float = TEST_FRACTION
    column: str = "listed_on"
    date_format: str | None = None

    def _condition(self, df: DataFrame) -> Column:
        date = (
            F.try_to_date(self.column, self.date_format)
            if self.date_format
            else F.col(self.column).try_cast("date")
        )
        if self.column in text_columns(df):
            error_message = F.concat(
                F.lit(f"Unreadable date in {self.column}: "), self.column
            )
            date = F.when(
                date.isNull() & F.col(self.column).isNotNull(),
                F.raise_error(error_message),
            ).otherwise(date)
        if self.test_start is not None:
            return date >= datetime.date.fromisoformat(self.test_start)
        cutoff = summarize(
            df,
            [],
            F.unix_date(date),
            {"day": Quantile(1 - as_fraction(self.test_share))},
        ).first()
        if cutoff is None or cutoff.day is None:
            return F.lit(False)
        return date >= F.date_from_unix_date(F.lit(math.ceil(cutoff.day)))


SPLITS = {
    "random": RandomSplit,
    "grouped": GroupedSplit,
    "spatial": SpatialSplit,
    "temporal": TemporalSplit,
}


def create_split(name: str, **options: Any) -> Split:
    """Create a split strategy by name, passing `options` to its constructor."""
    if name not in SPLITS:
        raise ValueError(f"Unknown split {name!r}; use one of {', '.join(SPLITS)}")
    return SPLITS[name](**options)


def with_three_way_split(df: DataFrame, column: str = POSTAL_CODE) -> DataFrame:
    """Assign each group to exactly one `side`: `test` as in `GroupedSplit`, then `calibration`, otherwise `train`."""
    groups_df = materialize(df.select(column).distinct())
    is_test = draw(groups_df, column, TEST_FRACTION, SEED)
    is_calibration = draw(
        groups_df.filter(~is_test), column, TEST_FRACTION, CALIBRATION_SEED
    )
    return df.withColumn(
        SIDE, F.when(is_test, TEST).when(is_calibration, CALIBRATION).otherwise(TRAIN)
    )


def audit_leakage(
    df: DataFrame,
    predicates: Mapping[str, Column],
    key_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count each split's train and test rows, and the test rows that match a training row on each named key set.

    `predicates` maps each split to its test predicate. Matches are aggregated, not joined, so hot keys cause no fan-out.
    """
    flags = {name: f"_test_{index}" for index, name in enumerate(predicates)}
    flagged_df = df.withColumns(
        {flags[name]: is_test for name, is_test in predicates.items()}
    )
    counts = [
        F.count("*").alias("_rows"),
        *[F.count_if(flag).alias(flag) for flag in flags.values()],
    ]
    columns = list(
        dict.fromkeys(column for keys in key_sets.values() for column in keys)
    )
    counts_df = flagged_df.groupingSets(list(key_sets.values()), *columns).agg(
        F.grouping_id().alias("_basis"), *counts
    )

    def sum_counts(keys: Sequence[str], row_count: Column) -> Column:
        grouping_id = sum(
            2**bit for bit, column in enumerate(reversed(columns)) if column not in keys
        )
        return F.zeroifnull(F.sum(F.when(F.col("_basis") == grouping_id, row_count)))

    def build_audit_record(name: str) -> dict:
        n_test = F.col(flags[name])
        first_keys = next(iter(key_sets.values()))
        n_train = F.col("_rows") - n_test
        matches = {
            label: sum_counts(keys, F.when(n_train > 0, n_test))
            for label, keys in key_sets.items()
        }
        return (
            dict(
                split_name=name,
                n_train=sum_counts(first_keys, n_train),
                n_test=sum_counts(first_keys, n_test),
            )
            | matches
        )

    return counts_df.select(
        explode_records(build_audit_record(name) for name in predicates)
    )
