"""Skew-resistant joins and aggregations that use salting to spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Each key's salts are tracked as a bitmask in one long. Adaptive query execution splits the partitions further.
N_SALTS = 64


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)).cast("int")
    )


def _aggregate_by_key(
    salted_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return salted_df.groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"), *aggregates
    )


def _join_on_salted_keys(
    salted_df: DataFrame, per_key_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on keys and salt, replicating rows only for the salts in use so rare keys cost no more than in a plain join."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(N_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    return salted_df.join(
        per_key_df.withColumn("_salt", F.explode(used_salts)), [*keys, "_salt"]
    ).drop("_salt", "_salts")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by `keys`. Keys must not be null.

    Groups are pre-aggregated before the shuffle, and each group's rows are spread across tasks by salting on the
    `salt_by` column. `df` is read twice, so it should be materialized or cheap to recompute.
    """
    salted_df = _add_salt(df, salt_by)
    return _join_on_salted_keys(
        salted_df,
        _aggregate_by_key(
            salted_df, keys, *(agg.alias(name) for name, agg in aggregates.items())
        ),
        keys,
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Inner join on `join_key`, salting `skewed_df` on the `salt_by` column to spread hot keys across tasks."""
    salted_df = _add_salt(skewed_df, salt_by)
    return _join_on_salted_keys(
        salted_df,
        _aggregate_by_key(salted_df, [join_key]).join(lookup_df, join_key),
        [join_key],
    )


def group_into_tiles(
    df: DataFrame, key: str, salt_by: str, rows_per_side: int
) -> GroupedData:
    """Partition each group's cross product of probe and non-probe rows into tiles of bounded size.

    The `is_probe` column of `df` marks the probes. A tile has up to about `rows_per_side` rows from each side, and each
    probe/non-probe pair in a group appears in exactly one tile. Groups missing either side produce no tiles.
    """
    is_probe = F.col("is_probe")
    sized_df = with_group_aggregates(
        df,
        [key],
        salt_by,
        _probe_parts=F.ceil(F.count_if(is_probe) / rows_per_side),
        _other_parts=F.ceil(F.count_if(~is_probe) / rows_per_side),
    ).filter("_probe_parts > 0 AND _other_parts > 0")
    n_own_parts = F.when(is_probe, F.col("_probe_parts")).otherwise(
        F.col("_other_parts")
    )
    n_opposite_parts = F.col("_probe_parts") + F.col("_other_parts") - n_own_parts
    replicated_df = sized_df.select(
        *df.columns,
        F.pmod(F.xxhash64(salt_by, key), n_own_parts).alias("_own"),
        F.explode(F.sequence(F.lit(0), n_opposite_parts - 1)).alias("_facing"),
    )
    return replicated_df.select(
        *df.columns,
        F.when(is_probe, F.col("_own"))
        .otherwise(F.col("_facing"))
        .alias("_probe_part"),
        F.when(is_probe, F.col("_facing"))
        .otherwise(F.col("_own"))
        .alias("_other_part"),
    ).groupBy(key, "_probe_part", "_other_part")
