"""Encode features as model inputs, using statistics fitted on training rows only.

Numeric features are median-imputed and then standardised. Text features are one-hot encoded, dropping the first
training category in code point order; that category and any unseen category encode as all zeros.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatgauge.domain import NUMERIC_FEATURES, TEXT_FEATURES
from flatgauge.functions.listing import category
from flatgauge.functions.numbers import finite_or_null, lookup_number
from flatgauge.operators.lookup import Lookup, collect_at_most
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.operators.ranking import number_rows
from flatgauge.operators.reshape import (
    explode_records,
    melt,
    melt_numbers,
    names_where,
    numeric_columns,
    text_columns,
)
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import materialize

# Sentinel for a `hot__` column when none of the feature's one-hot inputs is active.
NO_INPUT = -1

# Fallback for a feature with no training values: the infinite spread scales every value to 0.
UNFITTED_SCALING = {"fill_value": 0.0, "center": 0.0, "spread": math.inf}

# Each fitted model holds its categories in memory. `fit_vocabulary` and `with_one_hot_inputs` have no such limit.
MAX_CATEGORIES = 2_000_000

# Spark looks up keys in a map literal by linear scan, so larger vocabularies use a join instead.
MAX_INLINE_CATEGORIES = 96


def fit_scaling(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the median (`fill_value`) and the post-imputation `center` and `spread` per group and feature.

    Features with no values are omitted. The imputed column's moments are derived from those of the non-missing values,
    so imputation needs no extra scan. The spread is the population standard deviation, or 1 for a constant feature.
    """
    value = F.col("value")
    varies = F.min(value) < F.max(value)
    moments = dict(
        n_train=F.count("*"),
        mean=F.avg(value),
        variance=F.var_pop(value),
        varies=varies,
    )
    summary_df = summarize(
        melt_numbers(df, features, keys),
        [*keys, "feature"],
        value,
        {"fill_value": MEDIAN},
        moments,
    )
    return _scaling_from_summary(summary_df, keys)


def scale_column(
    column: str,
    fill_value: Column | float | None,
    center: Column | float,
    spread: Column | float,
) -> Column:
    """Impute null and non-finite values with `fill_value`, then standardise the column."""
    return (F.coalesce(finite_or_null(column), F.lit(fill_value)) - center) / spread


def count_numbers(
    df: DataFrame, features: Sequence[str], train_filters: Mapping[int, Column]
) -> DataFrame:
    """Count rows per training set ID (`training`), `feature` and `value`. Non-finite values are treated as null."""
    return _count_values(
        df,
        train_filters,
        lambda flagged_df, id_cols: melt_numbers(flagged_df, features, id_cols),
    )


def count_categories(
    df: DataFrame, features: Sequence[str], train_filters: Mapping[int, Column]
) -> DataFrame:
    """Count rows per training set ID (`training`), `feature` and `value` for text features."""
    return _count_values(
        df,
        train_filters,
        lambda flagged_df, id_cols: melt(flagged_df, features, id_cols, category),
    )


def _count_values(
    df: DataFrame,
    train_filters: Mapping[int, Column],
    melt_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Count values per training set, aggregating before the explode so that rows in several sets are not duplicated."""
    flags = {
        f"_is_in_{train_id}": condition for train_id, condition in train_filters.items()
    }
    counts = (
        melt_fn(df.withColumns(flags), list(flags))
        .groupBy(*flags, "feature", "value")
        .count()
    )
    exploded_df = counts.withColumn(
        "training", F.explode(names_where(dict(zip(train_filters, map(F.col, flags)))))
    )
    return exploded_df.groupBy("training", "feature", "value").agg(
        F.sum("count").alias("count")
    )


def _scaling_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the `fit_scaling` statistics per training set from the output of `count_numbers`."""
    counts = materialize(counts)
    keys = ["training", "feature"]
    value = F.col("value")
    count = F.col("count")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * count) / F.sum(F.when(value.isNotNull(), count))

    means_df = F.broadcast(
        counts.groupBy(*keys).agg(weighted_mean(value).alias("_mean"))
    )
    deviation = value - F.col("_mean")
    varies = F.min(value) < F.max(value)
    moments = dict(
        n_train=F.sum(count),
        mean=weighted_mean(value),
        variance=weighted_mean(deviation * deviation),
        varies=varies,
    )
    summary_df = summarize(
        counts.join(means_df, keys, "left"),
        keys,
        value,
        {"fill_value": MEDIAN},
        moments,
        "count",
    )
    return _scaling_from_summary(summary_df, ["training"])


def _scaling_from_summary(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_fraction = F.col("n") / F.col("n_train")
    mean_offset = F.col("mean") - F.col("fill_value")
    variance = valid_fraction * (
        F.col("variance") + (1 - valid_fraction) * mean_offset * mean_offset
    )
    return summary_df.filter(F.col("n") > 0).select(
        *keys,
        "feature",
        "n_train",
        (F.col("n_train") - F.col("n")).alias("n_missing"),
        "fill_value",
        (
            F.col("fill_value")
            + F.when(F.col("varies"), valid_fraction * mean_offset).otherwise(0.0)
        ).alias("center"),
        F.when(F.col("varies") & (variance > 0), F.sqrt(variance))
        .otherwise(1.0)
        .alias("spread"),
    )


def distinct_categories(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct (`feature`, `category`) pairs for each group."""
    return (
        melt(df, features, keys, category)
        .withColumnRenamed("value", "category")
        .distinct()
    )


def rank_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank each feature's categories in code point order, with the 1-based rank in `place`."""
    ranked_df = number_rows(
        distinct_categories(df, features), ["feature"], ["category"], "place"
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map categories to their one-hot `input_name` and `input_index`. Both are null for a feature's first category."""
    ranked_df = rank_categories(df, features)
    cardinalities = dict(ranked_df.groupBy("feature").count().collect())
    offsets = dict(
        zip(
            features,
            accumulate(
                (cardinalities.get(name, 1) - 1 for name in features), initial=0
            ),
        )
    )
    has_input = F.col("place") > 1
    index = lookup_number(F.col("feature"), offsets) + F.col("place") - 2
    name = F.when(has_input, _category_input_name(F.col("feature"), F.col("category")))
    return ranked_df.select(
        "feature",
        "category",
        name.alias("input_name"),
        F.when(has_input, index).alias("input_index"),
    )


def with_one_hot_inputs(
    df: DataFrame, vocabulary_df: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    """Add the names of each row's active one-hot inputs by joining a `fit_vocabulary` table of any size."""
    inputs_df = (
        vocabulary_df.dropna()
        .select("feature", "category", "input_name")
        .toDF("_feature", "_category", "_input")
    )
    lookup = Lookup.of(inputs_df, ["_category"])
    joined_df = df
    for feature in features:
        feature_lookup = replace(
            lookup,
            table=lookup.table.filter(F.col("_feature") == feature).drop("_feature"),
        )
        joined_df = feature_lookup.attach(
            joined_df.withColumn("_category", category(feature)), "left"
        )
        joined_df = joined_df.withColumnRenamed("_input", f"_input_{feature}")
    return joined_df.select(
        *df.columns,
        F.array_compact(F.array(*(f"_input_{column}" for column in features))).alias(
            name
        ),
    )


def unseen_rates(
    train_df: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Per feature, count the distinct categories not seen in training and the requests that contain them."""
    request_counts_df = (
        melt(requests, features, read=category)
        .groupBy("feature", F.col("value").alias("category"))
        .count()
    )
    known_df = distinct_categories(train_df, features).withColumn("known", F.lit(True))

    def build_aggregates(name: str) -> dict:
        is_feature = F.col("feature") == name
        is_unseen = is_feature & F.col("known").isNull()
        n_requests, n_unseen = (
            F.zeroifnull(F.sum(F.when(cond, F.col("count"))))
            for cond in (is_feature, is_unseen)
        )
        counts = dict(
            n_requests=n_requests,
            n_unseen=n_unseen,
            n_unseen_values=F.count_if(is_unseen),
        )
        return dict(
            feature=name, **counts, unseen_share=F.try_divide(n_unseen, n_requests)
        )

    return request_counts_df.join(known_df, ["feature", "category"], "left").select(
        explode_records(build_aggregates(name) for name in features)
    )


def _category_input_name(feature: Column, text: Column) -> Column:
    return F.concat(F.lit("cat__"), feature, F.lit("_"), text)


class NumericInput(NamedTuple):
    """A standardised input, (value - center) / spread, with missing values imputed as `fill_value`."""

    input_name: str
    input_index: int
    feature: str
    fill_value: float
    center: float
    spread: float


class CategoryInput(NamedTuple):
    """A one-hot input: 1 where the feature equals the category, otherwise 0."""

    input_name: str
    input_index: int
    feature: str
    category: str


class Encoding(Model):
    """Fitted preprocessing model for any batch or streaming DataFrame that has the feature columns.

    `transform` adds one column per feature: `num__<feature>` holds the standardised value and `hot__<feature>` the
    index of the active one-hot input. This keeps rows narrow regardless of cardinality.
    """

    def __init__(
        self, numbers: Iterable[NumericInput], categories: Iterable[CategoryInput]
    ):
        super().__init__()
        self.numbers = sorted(numbers, key=lambda spec: spec.input_index)
        self.categories = sorted(categories, key=lambda spec: spec.input_index)
        self.inputs = sorted(
            [*self.numbers, *self.categories], key=lambda spec: spec.input_index
        )
        self.vocabularies: dict[str, dict[str, int]] = {}
        self._lookups: dict[str, Lookup] = {}
        for spec in self.categories:
            self.vocabularies.setdefault(spec.feature, {})[
                spec.category
            ] = spec.input_index

    @property
    def input_names(self) -> list[str]:
        """Names of all inputs, ordered by index."""
        return [spec.input_name for spec in self.inputs]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from each feature that has inputs to its `transform` output column, numeric features first."""
        numeric_cols = {spec.feature: f"num__{spec.feature}" for spec in self.numbers}
        return numeric_cols | {
            feature: f"hot__{feature}" for feature in self.vocabularies
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_hot_inputs(dataset).withColumns(self.scaled_numbers())

    def scaled_numbers(self, fill: bool = True) -> dict[str, Column]:
        """Return the `num__` columns. `fill=False` leaves missing values null, for forests that handle them natively."""
        output_cols = self.columns
        return {
            output_cols[spec.feature]: scale_column(
                spec.feature,
                spec.fill_value if fill else None,
                spec.center,
                spec.spread,
            )
            for spec in self.numbers
        }

    def _with_hot_inputs(self, df: DataFrame) -> DataFrame:
        index_exprs = {}
        for feature, vocabulary in self.vocabularies.items():
            output_col = self.columns[feature]
            if len(vocabulary) <= MAX_INLINE_CATEGORIES:
                index_exprs[output_col] = lookup_number(category(feature), vocabulary)
            else:
                if feature not in self._lookups:
                    spark = df.sparkSession
                    schema = f"_category string, {output_col} int"
                    self._lookups[feature] = Lookup.of_rows(
                        spark, vocabulary.items(), schema, ["_category"]
                    )
                keyed_df = df.drop(output_col).withColumn(
                    "_category", category(feature)
                )
                df = self._lookups[feature].attach(keyed_df, "left")
                index_exprs[output_col] = F.col(output_col)
        one_hot_cols = {
            name: F.coalesce(index, F.lit(NO_INPUT))
            for name, index in index_exprs.items()
        }
        return df.withColumns(one_hot_cols).drop("_category")

    def hot_input_names(self) -> Column:
        """Return an array of the active one-hot input names for each row of a transformed DataFrame."""
        names = [
            F.when(
                F.col(self.columns[feature]) != NO_INPUT,
                _category_input_name(F.lit(feature), category(feature)),
            )
            for feature in self.vocabularies
        ]
        return F.array_compact(F.array(*names).cast("array<string>"))

    def with_vector(self, encoded_df: DataFrame, name: str = "features") -> DataFrame:
        """Assemble a transformed DataFrame's inputs into a sparse `pyspark.ml` vector column, numeric inputs first."""
        numeric_cols = [self.columns[spec.feature] for spec in self.numbers]
        positions = {}
        for feature, vocabulary in self.vocabularies.items():
            index = F.col(self.columns[feature])
            position_col = f"_position_{feature}"
            position = F.when(index == NO_INPUT, len(vocabulary)).otherwise(
                index - min(vocabulary.values())
            )
            # Declaring the cardinality saves OneHotEncoder a scan. It drops the last position, used here for NO_INPUT.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(vocabulary) + 1}}
            positions[position_col] = position.cast("double").alias(
                position_col, metadata=metadata
            )
        df = encoded_df.select("*", *positions.values())
        one_hot_cols = [f"{column}_hot" for column in positions]
        if positions:
            df = (
                OneHotEncoder(inputCols=list(positions), outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=numeric_cols + one_hot_cols, outputCol=name
        )
        return assembler.transform(df).select(*encoded_df.columns, name)


class FeatureEncoder(Estimator):
    """Estimator that fits an `Encoding` on training rows. Can be used as a `pyspark.ml.Pipeline` stage."""

    def __init__(
        self,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        texts: Sequence[str] = TEXT_FEATURES,
    ):
        super().__init__()
        self.numbers = list(numbers)
        self.texts = list(texts)

    @classmethod
    def by_type(cls, df: DataFrame, exclude: Sequence[str] = ()) -> "FeatureEncoder":
        """Create an encoder for all numeric and text columns of `df` except those in `exclude`."""
        return cls(numeric_columns(df, exclude), text_columns(df, exclude))

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise RuntimeError(
            "The preprocessing is not fitted: call fit on the training rows and use its result"
        )

    def _fit(self, dataset: DataFrame) -> Encoding:
        return self.fit_each(dataset, {"all": F.lit(True)}).get(
            "all"
        ) or self._encoding([], [])

    def fit_each(
        self, df: DataFrame, train_filters: Mapping[Hashable, Column]
    ) -> dict[Hashable, Encoding]:
        """Fit one encoding per named training filter, sharing the scans. Filters that match no rows are omitted."""
        filters_by_id = dict(enumerate(train_filters.values()))

        def collect_scaling() -> list[Row]:
            if len(filters_by_id) > 1:
                return _scaling_from_counts(
                    count_numbers(df, self.numbers, filters_by_id)
                ).collect()
            train_df = df.select(
                F.explode(names_where(filters_by_id)).alias("training"), *self.numbers
            )
            return fit_scaling(train_df, self.numbers, ["training"]).collect()

        def collect_categories() -> list[Row]:
            categories_df = (
                count_categories(df, self.texts, filters_by_id)
                .drop("count")
                .withColumnRenamed("value", "category")
            )
            return collect_at_most(
                categories_df,
                MAX_CATEGORIES * len(train_filters),
                f"categories for {len(train_filters)} models",
            )

        results = run_concurrently(
            df.sparkSession,
            lambda: collect_scaling() if self.numbers else [],
            lambda: collect_categories() if self.texts else [],
        )
        stats_by_id = defaultdict(lambda: ([], []))
        for result_index, rows in enumerate(results):
            for row in rows:
                stats_by_id[row.training][result_index].append(row)
        return {
            name: self._encoding(*stats_by_id[train_id])
            for train_id, name in enumerate(train_filters)
            if train_id in stats_by_id
        }

    def _encoding(
        self, scaling_rows: Sequence[Row], category_rows: Sequence[Row]
    ) -> Encoding:
        statistics = {
            row.feature: (row.fill_value, row.center, row.spread)
            for row in scaling_rows
        }
        numeric_inputs = [
            NumericInput(
                f"num__{feature}",
                index,
                feature,
                *statistics.get(feature, UNFITTED_SCALING.values()),
            )
            for index, feature in enumerate(self.numbers)
        ]
        feature_categories = [
            (feature, text)
            for feature in self.texts
            for text in sorted(
                row.category for row in category_rows if row.feature == feature
            )[1:]
        ]
        indexed = enumerate(feature_categories, start=len(numeric_inputs))
        return Encoding(
            numeric_inputs,
            [
                CategoryInput(f"cat__{name}_{text}", i, name, text)
                for i, (name, text) in indexed
            ],
        )
