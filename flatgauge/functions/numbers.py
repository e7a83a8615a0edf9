"""Numeric column expressions that handle null, NaN and infinite values.

Spark sorts NaN above infinity and its `least` and `greatest` skip nulls, so plain comparisons would let NaN pass a
lower bound and turn a missing value into a bound.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | float | None


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_fraction(value: Fraction | float) -> Fraction:
    """Convert a value to a Fraction via its string representation, so 0.2 becomes exactly 1/5."""
    return Fraction(str(value))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite. Uses two comparisons to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def is_between(value: Column | str, lower: Bound, upper: Bound) -> Column:
    """Return whether the value is in [lower, upper], where None means unbounded. Never true for null or NaN."""
    return as_column(value).between(
        -math.inf if lower is None else lower, math.inf if upper is None else upper
    )


def clip(value: Column | str, lower: Bound, upper: Bound) -> Column:
    """Clip the value to [lower, upper], ignoring None or null bounds. Returns null for null or NaN input."""
    value = as_column(value)
    return (
        F.when(F.isnan(value), None)
        .when(value < lower, lower)
        .when(value > upper, upper)
        .otherwise(value)
    )


def bin_label(value: Column | str, upper_edges: Mapping[str, float]) -> Column:
    """Return the label of the value's right-closed bin, or null if the value is <= 0 or above the last edge."""
    value = as_column(value)
    label = F.when(value <= 0, None)
    for name, edge in upper_edges.items():
        label = label.when(value <= edge, name)
    return label


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that filtering on its negation keeps those rows."""
    return condition.eqNullSafe(True)


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(add, terms)


def constant(values: Sequence, data_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid passing each element to Spark separately."""
    return F.from_json(F.lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def lookup_number(key: Column, mapping: Mapping[str, int]) -> Column:
    """Look up `key` in a small string-to-integer mapping, returning null if it is not found."""
    keys = constant(list(mapping), "array<string>")
    values = constant(list(mapping.values()), "array<int>")
    return F.try_element_at(F.map_from_arrays(keys, values), key)
