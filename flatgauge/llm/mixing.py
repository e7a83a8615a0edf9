"""Weighted source mixing using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines its sampling rate, the expected number of copies of each document. The integer part of the
rate is always taken. Fractional parts are rounded pairwise: word mass is randomly transferred between two documents,
preserving the total and each expected value, until one fraction reaches 0 or 1. Each group of documents passes at most
one remaining fraction to the next level of a reduction tree. A source therefore misses its target by at most half a
document, whereas the error of independent sampling grows with the square root of the document count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import columns
from flatgauge.llm.corpus import broadcast_if_small, drop_null_ids
from flatgauge.llm.words import WORD_PATTERN
from flatgauge.operators.lookup import Lookup, join_null_safe, local_frame
from flatgauge.operators.ranking import number_rows
from flatgauge.sources.scratch import materialize

FAN_IN = 16_384

# A function that adds a `weight` column to a DataFrame with one row per source (`source`, `source_size`).
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign fixed weights by source name, falling back to `default`. The key None matches a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = local_frame(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            float(default), "weight"
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [F.col("source").asc_nulls_last()], "place")
        weight = F.get(
            F.lit([float(value) for value in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Parameters for allocating a budget of `volume` times the corpus word count across sources by weight.

    Each source is capped at `max_copies` times its word count. Any excess is redistributed to the other sources by
    weight; if all are capped, the mix is smaller than requested. Sources without a positive weight are excluded.
    """

    weighting: Weighting
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "volume must not be negative, max_copies must be at least 1 and fan_in at least 2"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Returns `doc_id`, `source`, `row_hash`, `n_rows`, `size` (word count, split on ASCII whitespace), `source_size`,
    `target` (the source's target word count) and `copies`. Rows with the same id, source and text form one sampling
    unit and are reported once, with their count in `n_rows`. A null source is treated as its own source. Null texts and
    texts without words have size 0 and get the integer part of their source's sampling rate. The plan is deterministic
    for the same rows and seed on any cluster.
    """
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_sizes = drop_null_ids(documents).select(
        F.col("doc_id").cast("long"), "source", _row_hash(), word_count
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    source_size = F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
    sources = materialize(
        config.weighting(
            units.groupBy("source").agg(source_size, F.count("*").alias("n_units"))
        )
    )
    targets = Lookup.of(
        _allocate_source_targets(sources, config).drop("weight"), ["source"]
    )

    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(config.max_copies)
    )
    fraction = F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0)
    with_rates = targets.attach(units).withColumns(
        {"copies": F.floor(rate), "fraction": fraction}
    )
    rounded = _round_hierarchically(
        with_rates,
        sources.agg(F.max("n_units")).first()[0] or 0,
        config.fan_in,
        config.seed,
    )
    # Round each source's last remaining fraction to the nearest integer.
    copies = (F.col("copies") + F.round("fraction").cast("long")).alias("copies")
    return rounded.select(
        "doc_id",
        "source",
        "row_hash",
        "n_rows",
        "size",
        "source_size",
        "target",
        copies,
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample `documents` using the copy counts from `plan_mix`, preserving all columns."""
    plan = materialize(
        plan_mix(documents, config)
        .filter("copies > 0")
        .select("doc_id", "row_hash", "copies")
    )
    keyed_docs = drop_null_ids(documents).select(
        "doc_id", _row_hash(), F.struct("*").alias("document")
    )
    sampled = keyed_docs.join(broadcast_if_small(plan), ["doc_id", "row_hash"])
    return sampled.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.*"
    )


def _row_hash() -> Column:
    return F.xxhash64("source", F.isnull("source"), "text", F.isnull("text")).alias(
        "row_hash"
    )


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate a target word count to each source by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap. Each step runs one aggregation.
    """
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * config.max_copies
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * config.volume
                - F.zeroifnull(F.sum(F.when(is_capped, cap)))
            ).alias("to_share"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_capped == n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(words_per_weight, stats.to_share / stats.open_weight)
        n_capped = stats.n_capped


def _round_hierarchically(
    units: DataFrame, max_units_per_source: int, fan_in: int, seed: int
) -> DataFrame:
    """Round all but at most one fraction per source to 0 or 1 using a tree reduction.

    Each tree node processes about `fan_in` rows from a single source.
    """
    is_fractional = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    random_key = F.xxhash64(F.lit(seed), "doc_id", "row_hash")
    units = units.withColumns(
        {
            "draw": random_key,
            "node": F.pmod(random_key, F.ceil(F.col("n_units") / fan_in)),
        }
    )
    rounded_by_level = []
    while fan_in ** len(rounded_by_level) < max_units_per_source:
        rounded_by_level.append(units.filter(~is_fractional))
        nodes = units.filter(is_fractional).groupBy("source", "node")
        units = materialize(
            nodes.applyInArrow(
                _make_node_rounder(len(rounded_by_level)), units.schema.toNullable()
            )
        )
        units = units.withColumn("node", F.floor(F.col("node") / fan_in))
    return reduce(DataFrame.union, rounded_by_level, units)


def _make_node_rounder(level: int) -> Callable[[pa.Table], pa.Table]:
    def round_node(units: pa.Table) -> pa.Table:
        units = units.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        fractions, sizes, n_rows, random_keys = columns(
            units, "fraction", "size", "n_rows", "draw"
        )
        rounded = pivotal_round(
            fractions,
            sizes * n_rows,
            np.random.default_rng([level, int(random_keys[0]) % 2**64]),
        )
        return units.set_column(
            units.schema.get_field_index("fraction"), "fraction", pa.array(rounded)
        )

    return round_node


def pivotal_round(
    fractions: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one fraction to 0 or 1, preserving expected values and the sum weighted by `sizes`."""
    masses = fractions * sizes
    while len(fractional_idx := np.flatnonzero((masses > 0) & (masses < sizes))) > 1:
        left_idx = fractional_idx[:-1:2]
        right_idx = fractional_idx[1::2]
        total = masses[left_idx] + masses[right_idx]
        left_gain = np.minimum(total, sizes[left_idx]) - masses[left_idx]
        left_loss = np.minimum(total, sizes[right_idx]) - masses[right_idx]
        transfer_to_left = (
            rng.random(len(left_idx)) * (left_gain + left_loss) < left_loss
        )
        receiver_idx = np.where(transfer_to_left, left_idx, right_idx)
        donor_idx = np.where(transfer_to_left, right_idx, left_idx)
        masses[receiver_idx] = np.minimum(total, sizes[receiver_idx])
        masses[donor_idx] = np.minimum(total - masses[receiver_idx], sizes[donor_idx])
    return masses / sizes
