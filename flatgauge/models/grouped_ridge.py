"""Ridge regression per group (e.g. per region). All groups share the same scans to preprocess, fit and score."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import NUMERIC_FEATURES, PREDICTION, TEXT_FEATURES
from flatgauge.functions.listing import category
from flatgauge.functions.numbers import sum_columns, finite_or_null
from flatgauge.models.normal_equations import INTERCEPT, fit_weights
from flatgauge.operators.encoding import fit_scaling
from flatgauge.operators.lookup import Lookup

DENSE_TERMS = (INTERCEPT, *NUMERIC_FEATURES)


@dataclass(frozen=True)
class GroupedRidge:
    """Fitted models. Per group, `scaling` has a row per numeric feature and `weights` one per input or intercept."""

    key: str
    scaling: Lookup
    weights: Lookup

    @classmethod
    def fit(cls, df: DataFrame, key: str, penalty: float = 1.0) -> "GroupedRidge":
        """Fit each group's preprocessing, then minimise its SSE + penalty * sum w^2 with an unpenalised intercept."""
        scaling = Lookup.of(fit_scaling(df, NUMERIC_FEATURES, [key]), [key, "feature"])
        num_cols = {name: F.col(f"num__{name}") for name in NUMERIC_FEATURES}
        weights = fit_weights(
            _scale_features(df, scaling, key),
            [key],
            num_cols,
            TEXT_FEATURES,
            l1=0.0,
            l2=penalty,
        )
        return cls(key, scaling, Lookup.of(weights, [key, "feature", "category"]))

    def input_counts(self) -> DataFrame:
        """Return the number of model inputs per group as `n_inputs`."""
        return self.weights.table.groupBy(self.key).agg(
            (F.max("input_index") + 1).cast("int").alias("n_inputs")
        )

    def transform(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Score each row with its group's model. The prediction is null if the group has no model."""
        dense_weights = _pivot_features(
            self.weights.table, self.key, DENSE_TERMS, F.col("weight"), "_weight_"
        )
        joined = dense_weights.attach(
            _scale_features(df, self.scaling, self.key), "left"
        )
        for name in TEXT_FEATURES:
            keyed = joined.withColumns(
                {"feature": F.lit(name), "category": category(name)}
            )
            joined = (
                self.weights.attach(keyed, "left")
                .withColumnRenamed("weight", f"_weight_{name}")
                .drop("input_index")
            )
        dense_terms = [
            F.col(f"_weight_{name}") * F.col(f"num__{name}") for name in DENSE_TERMS
        ]
        categorical_terms = [F.zeroifnull(f"_weight_{name}") for name in TEXT_FEATURES]
        return joined.select(
            *df.columns, sum_columns(dense_terms + categorical_terms).alias(output)
        )


def _pivot_features(
    df: DataFrame, key: str, features: tuple[str, ...], value: Column, prefix: str
) -> Lookup:
    """Pivot one row per group and feature into a lookup with one row per group."""
    agg_exprs = [
        F.max(F.when(F.col("feature") == name, value)).alias(prefix + name)
        for name in features
    ]
    return Lookup.of(df.groupBy(key).agg(*agg_exprs), [key])


def _scale_features(df: DataFrame, scaling: Lookup, key: str) -> DataFrame:
    def impute_and_scale(name: str) -> Column:
        scale = F.col(f"_scale_{name}")
        return F.zeroifnull(
            (F.coalesce(finite_or_null(name), scale.fill_value) - scale.center)
            / scale.spread
        )

    scales = _pivot_features(
        scaling.table,
        key,
        NUMERIC_FEATURES,
        F.struct("fill_value", "center", "spread"),
        "_scale_",
    )
    inputs = {f"num__{INTERCEPT}": F.lit(1.0)} | {
        f"num__{name}": impute_and_scale(name) for name in NUMERIC_FEATURES
    }
    return scales.attach(df, "left").withColumns(inputs)
