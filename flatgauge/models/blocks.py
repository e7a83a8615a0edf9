"""Binning and packing of training rows into bounded-size blocks for the tree learners."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatgauge.domain import LISTING_ID, TARGET
from flatgauge.models.base import TrainingSet
from flatgauge.models.batches import iter_numpy_blocks
from flatgauge.models.bins import Bins
from flatgauge.models.forest import InputLayout
from flatgauge.operators.encoding import count_categories, count_numbers, scale_column
from flatgauge.operators.lookup import Lookup
from flatgauge.operators.ranking import running_total
from flatgauge.operators.reshape import union_all
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import materialize

BLOCK_SCHEMA = (
    "set_no int, part int, codes binary, rents binary, tickets binary, is_train binary"
)

BLOCK_ROWS = 16_384

# Minimum partitions per training set and maximum blocks per partition. Every task returns histograms of the same size,
# so fewer, larger partitions reduce the aggregation cost.
MIN_PARTS, MAX_BLOCKS_PER_PART = 2, 256

# When many fits share a training set, parallelize across fits instead of splitting partitions of up to this many blocks.
SHARED_PART_BLOCKS = 16

BINS_PER_FEATURE = 64

# Offset of a threshold above its quantile, in the feature's original unit or standard deviations, whichever is smaller.
THRESHOLD_MARGIN = 1e-7

# Labels are quantized to this many bits. Sums of up to half a billion labels are then
# exact, so trees do not depend on summation order.
LABEL_BITS = 24


@dataclass(frozen=True)
class SetSummary:
    """The bins and summary statistics that a task needs for one training set."""

    bins: Bins
    n_rows: int
    n_train: int
    mean_rent: float
    mean_log_rent: float
    min_rent: float
    max_rent: float

    def unit(self, log_target: bool = False) -> float:
        """Return the quantization step for labels and leaf values."""
        max_abs_label = (
            math.log1p(self.max_rent)
            if log_target
            else max(self.max_rent, -self.min_rent)
        )
        return 2.0 ** (math.frexp(max_abs_label)[1] - LABEL_BITS)


@dataclass(frozen=True)
class Block:
    """A block of rows from one training set: bin indexes, rents, listing id hashes and train/holdout flags."""

    codes: np.ndarray
    rents: np.ndarray
    tickets: np.ndarray
    is_train: np.ndarray

    @classmethod
    def unpack(cls, record: Mapping, bins: Bins) -> Block:
        """Return a zero-copy view of a serialized block."""
        dtypes = dict(codes=bins.dtype, rents=float, tickets=np.uint32, is_train=bool)
        codes, *other_fields = (
            np.frombuffer(record[name], dtype) for name, dtype in dtypes.items()
        )
        return cls(codes.reshape(-1, bins.n_columns), *other_fields)

    @classmethod
    def join(cls, records: Iterable[Mapping], bins: Bins) -> Block:
        """Deserialize several blocks and concatenate them into one."""
        return cls(
            *map(
                np.concatenate,
                zip(*(vars(cls.unpack(record, bins)).values() for record in records)),
            )
        )

    def __getitem__(self, index: np.ndarray | slice) -> Block:
        return Block(*(array[index] for array in vars(self).values()))


def seeded_hash(keys: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Return a pseudorandom 32-bit hash of each key, determined only by the key and the seed."""
    return keys * np.uint32(seed | 1)


def generate_tree_seeds(seed: int, n_trees: int) -> list[int]:
    """Derive one random seed per tree from `seed`."""
    return np.random.default_rng(seed).integers(2**32, size=n_trees).tolist()


class PackedSets:
    """Training sets packed into one DataFrame of blocks, with `n_parts` partitions each and `set_no` in input order.

    A category with fewer than `min_leaf_rows` training rows can never be split on, so it gets no bin.
    """

    def __init__(
        self,
        sets: Sequence[TrainingSet],
        min_leaf_rows: int = 1,
        with_held_out: bool = False,
        block_rows: int = BLOCK_ROWS,
        n_parts: int | None = None,
        fits_per_set: int = 1,
    ):
        self.spark = sets[0].table.sparkSession
        self.block_rows = block_rows
        dfs = [
            _tag_set_rows(set_no, train_set, with_held_out)
            for set_no, train_set in enumerate(sets)
        ]
        stats, bins = run_concurrently(
            self.spark,
            lambda: _collect_set_statistics(dfs),
            lambda: _fit_bins(sets, min_leaf_rows),
        )
        self.summaries = [
            SetSummary(bins[set_no], *stats[set_no]) for set_no in range(len(sets))
        ]
        n_blocks = math.ceil(
            max(summary.n_rows for summary in self.summaries) / block_rows
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        self.n_parts = n_parts or choose_partition_count(
            n_blocks, parallelism, fits_per_set
        )
        self.blocks = union_all(
            self._pack(set_no, dfs[set_no], train_set)
            for set_no, train_set in enumerate(sets)
        )

    def _pack(self, set_no: int, df: DataFrame, train_set: TrainingSet) -> DataFrame:
        bins = self.summaries[set_no].bins
        block_rows = self.block_rows
        n_parts = self.n_parts

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rents, id_hashes, is_train, *inputs in iter_numpy_blocks(
                batches, block_rows
            ):
                arrays = dict(
                    codes=bins.locate(inputs),
                    rents=rents,
                    tickets=id_hashes,
                    is_train=is_train,
                )
                serialized = {name: [array.tobytes()] for name, array in arrays.items()}
                yield pa.record_batch(
                    {"set_no": np.int32([set_no]), "part": id_hashes[:1] % n_parts}
                    | serialized
                )

        id_hash = F.hash(LISTING_ID).alias("ticket")
        encoded_df = train_set.encoding.transform(df)
        projected_df = encoded_df.select(
            F.col(TARGET).cast("double"),
            id_hash,
            "_is_train",
            *train_set.encoding.columns.values(),
        )
        return projected_df.repartitionById(
            n_parts, F.pmod("ticket", F.lit(n_parts))
        ).mapInArrow(pack_partition, BLOCK_SCHEMA)


def choose_partition_count(
    n_blocks: int, parallelism: int, fits_per_set: int = 1
) -> int:
    """Choose the number of partitions per training set.

    Fewer than `parallelism` suffice when groups of fits can evenly fill the remaining task slots.
    """
    candidates = [
        parallelism // n_groups
        for n_groups in range(1, fits_per_set + 1)
        if parallelism % n_groups == 0
    ]
    target_parts = max(MIN_PARTS, n_blocks // SHARED_PART_BLOCKS)
    n_parts = min(
        (count for count in candidates if count >= target_parts), default=parallelism
    )
    return max(
        MIN_PARTS, min(n_blocks, n_parts), math.ceil(n_blocks / MAX_BLOCKS_PER_PART)
    )


def _tag_set_rows(
    set_no: int, train_set: TrainingSet, with_held_out: bool
) -> DataFrame:
    df = train_set.table if with_held_out else train_set.rows
    return df.withColumns({"_set_no": F.lit(set_no), "_is_train": train_set.is_train})


def _collect_set_statistics(dfs: Sequence[DataFrame]) -> dict[int, Row]:
    rent = F.when(F.col("_is_train"), F.col(TARGET))
    union_df = union_all(df.select("_set_no", "_is_train", TARGET) for df in dfs)
    agg_exprs = (
        F.count("*"),
        F.count(rent),
        F.avg(rent),
        F.avg(F.log1p(rent)),
        F.min(rent),
        F.max(rent),
    )
    return {
        row[0]: row[1:] for row in union_df.groupBy("_set_no").agg(*agg_exprs).collect()
    }


def _fit_bins(sets: Sequence[TrainingSet], min_leaf_rows: int) -> list[Bins]:
    """Fit each set's bins. Sets on the same table share one value count, and only distinct values are encoded."""
    sets_by_table = defaultdict(dict)
    for set_no, train_set in enumerate(sets):
        sets_by_table[id(train_set.table)][set_no] = train_set
    actions = [
        partial(_compute_bin_edges, table_sets) for table_sets in sets_by_table.values()
    ]
    actions += [
        partial(_find_frequent_inputs, table_sets, min_leaf_rows)
        for table_sets in sets_by_table.values()
    ]
    values = defaultdict(list)
    for set_no, column, value in sorted(
        chain.from_iterable(run_concurrently(sets[0].table.sparkSession, *actions))
    ):
        values[set_no, column].append(value)

    def build_bins(set_no: int, train_set: TrainingSet) -> Bins:
        layout = InputLayout.of(train_set.encoding)
        scalers = train_set.encoding.numbers
        cuts = [
            np.add(values[set_no, i], THRESHOLD_MARGIN / max(scaler.spread, 1))
            for i, scaler in enumerate(scalers)
        ]
        inputs = sorted(
            index
            for i in range(len(scalers), layout.n_columns)
            for index in values[set_no, i]
        )
        return Bins(cuts, layout, inputs)

    return [build_bins(set_no, train_set) for set_no, train_set in enumerate(sets)]


def _compute_bin_edges(sets: Mapping[int, TrainingSet]) -> list[tuple[int, int, float]]:
    """Return (set number, column, encoded value) for each numeric bin edge. The sets must share one table."""
    inputs = [
        (set_no, *entry)
        for set_no, train_set in sets.items()
        for entry in enumerate(train_set.encoding.numbers)
    ]
    if not inputs:
        return []
    df, train_filters = _get_table_and_train_filters(sets)
    counts_df = count_numbers(
        df, sorted({scaler.feature for *_, scaler in inputs}), train_filters
    )
    stats = [
        (set_no, i, scaler.feature, scaler.fill_value, scaler.center, scaler.spread)
        for set_no, i, scaler in inputs
    ]
    schema = "training int, column int, feature string, fill_value double, center double, spread double"
    scaling_lookup = Lookup.of_rows(
        df.sparkSession, stats, schema, ["training", "feature"]
    )
    scaled_value = scale_column(
        "value", *map(F.col, ("fill_value", "center", "spread"))
    ).alias("value")
    grouped = scaling_lookup.attach(counts_df).groupBy(
        F.col("training").alias("set_no"), "column", scaled_value
    )
    return _compute_quantiles(
        materialize(grouped.agg(F.sum("count").alias("count")))
    ).collect()


def _find_frequent_inputs(
    sets: Mapping[int, TrainingSet], min_rows: int
) -> list[tuple[int, int, int]]:
    """Return (set number, column, input index) for each one-hot input set in at least `min_rows` training rows.

    The sets must share one table.
    """
    features = sorted(
        {
            feature
            for train_set in sets.values()
            for feature in train_set.encoding.vocabularies
        }
    )
    if not features:
        return []
    df, train_filters = _get_table_and_train_filters(sets)
    counts_df = count_categories(df, features, train_filters)
    frequent_categories = set(
        counts_df.filter(F.col("count") >= min_rows).drop("count").collect()
    )
    return [
        (set_no, column, index)
        for set_no, train_set in sets.items()
        for column, feature in enumerate(train_set.encoding.columns)
        for category, index in train_set.encoding.vocabularies.get(feature, {}).items()
        if (set_no, feature, category) in frequent_categories
    ]


def _get_table_and_train_filters(
    sets: Mapping[int, TrainingSet],
) -> tuple[DataFrame, dict[int, Column]]:
    return next(iter(sets.values())).table, {
        set_no: train_set.is_train for set_no, train_set in sets.items()
    }


def _compute_quantiles(counts_df: DataFrame) -> DataFrame:
    """Compute each feature's bin edges from its exact quantiles, or from its distinct values if cardinality is low.

    Quantiles are spaced more densely in the tails, where rents vary most. They depend only on ranks, so outliers
    do not reduce the resolution for typical values.
    """
    keys = ["set_no", "column"]
    totals_lookup, cumulative_df = run_concurrently(
        counts_df.sparkSession,
        lambda: Lookup.of(
            counts_df.groupBy(*keys).agg(
                F.sum("count").alias("n"), F.count("*").alias("n_values")
            ),
            keys,
        ),
        lambda: running_total(counts_df, keys, ["value"], F.col("count"), "reached"),
    )
    start_bin, end_bin = (
        F.floor(F.acos(1 - 2 * rank / F.col("n")) * (BINS_PER_FEATURE / math.pi))
        for rank in (F.col("reached") - F.col("count"), F.col("reached"))
    )
    is_bin_edge = (F.col("reached") < F.col("n")) & (
        (end_bin > start_bin) | (F.col("n_values") <= BINS_PER_FEATURE)
    )
    return (
        totals_lookup.attach(cumulative_df).filter(is_bin_edge).select(*keys, "value")
    )
