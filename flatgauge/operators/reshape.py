"""DataFrame reshaping helpers, mostly for processing many columns in a single aggregation."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from flatgauge.functions.numbers import finite_or_null, nan_as_null


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    read: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Unpivot `columns` into (`feature`, `value`) rows, retaining `id_columns`."""
    wide_df = df.select(*id_columns, *[read(name).alias(name) for name in columns])
    return wide_df.unpivot(list(id_columns), list(columns), "feature", "value")


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns, casting to double and replacing non-finite values with null."""
    return melt(
        df, columns, id_columns, lambda name: F.col(name).cast("double")
    ).withColumn("value", finite_or_null("value"))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that explodes a row into one row per record. Values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def names_where(conditions: Mapping[Any, Column]) -> Column:
    """Return an array of the keys whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filters and projections."""
    return F.explode(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns({name: nan_as_null(name) for name in _float_columns(df)})


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all floating-point columns."""
    return df.withColumns({name: finite_or_null(name) for name in _float_columns(df)})


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of `schema` that is missing from `df`."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns. Booleans do not count as numeric."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def _float_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
