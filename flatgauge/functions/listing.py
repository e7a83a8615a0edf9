"""Row-level listing features. None depends on other rows or on a rent column, which prevents target leakage."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatgauge.domain import (
    AGE_REFERENCE_YEAR,
    MAX_BUILDING_AGE,
    MAX_ROOMS_PER_M2,
    UNKNOWN,
)
from flatgauge.functions.numbers import (
    sum_columns,
    as_column,
    clip,
    finite_or_null,
    null_as_false,
)


def district_name(district_and_borough: Column | str) -> Column:
    """Extract the district from an underscore-delimited district and borough, such as `Alt_Ostrahn_Ulvwerder`.

    The borough is the last word unless it has the same name as the district, in which case that name appears twice.
    """
    text = as_column(district_and_borough)
    first_half = F.left(text, (F.length(text) / 2).cast("int"))
    before_borough = F.left(
        text, F.length(text) - F.length(F.substring_index(text, "_", -1)) - 1
    )
    name = F.when(
        text == F.concat(first_half, F.lit("_"), first_half), first_half
    ).otherwise(before_borough)
    return F.replace(name, F.lit("_"), F.lit(" "))


def building_age(
    year_constructed: Column | str, reference_year: int = AGE_REFERENCE_YEAR
) -> Column:
    """Return the building's age in `reference_year`, clipped to [0, MAX_BUILDING_AGE]."""
    return clip(
        F.lit(float(reference_year)) - finite_or_null(year_constructed),
        0,
        MAX_BUILDING_AGE,
    ).cast("int")


def log_size(living_space: Column | str) -> Column:
    """Return ln(1 + living space), or null where it is undefined."""
    return F.log1p(finite_or_null(living_space))


def room_density(rooms: Column | str, living_space: Column | str) -> Column:
    """Return rooms per m², capped at `MAX_ROOMS_PER_M2`. A positive room count with zero area gives the cap."""
    rooms = finite_or_null(rooms)
    area = finite_or_null(living_space)
    density = F.try_divide(rooms, area)
    return F.when(
        (density > MAX_ROOMS_PER_M2) | ((area == 0) & (rooms > 0)), MAX_ROOMS_PER_M2
    ).otherwise(density)


def amenity_score(flags: Sequence[Column | str]) -> Column:
    """Count the flags that are true, treating null as false."""
    return sum_columns(null_as_false(as_column(flag)).cast("int") for flag in flags)


def category(text: Column | str) -> Column:
    """Fill nulls in a categorical feature with `unknown`."""
    return F.coalesce(as_column(text), F.lit(UNKNOWN))
