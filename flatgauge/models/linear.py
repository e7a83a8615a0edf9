"""Constant baselines and linear models: least squares, ridge, lasso and elastic net."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import TARGET
from flatgauge.functions.numbers import sum_columns, constant
from flatgauge.models.base import Learner, TrainingSet
from flatgauge.models.normal_equations import fit_weights
from flatgauge.operators.encoding import Encoding
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.session import run_concurrently

# `LinearRegression` aggregates a dense Gram matrix, and falls back to scanning the data hundreds of times when that
# gets too large. Above this many inputs, use the sparse normal equations instead.
MAX_DENSE_INPUTS = 1024

MAX_ITERATIONS = 5000
TOLERANCE = 1e-12

# Postal codes and districts are collinear. This tiny L2 penalty selects the minimum-norm solution.
TIE_BREAKING_PENALTY = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus one weight per input, in euros per unit."""

    intercept: float
    weights: Sequence[float]

    def to_json(self) -> str:
        """Serialise the model to JSON, with the weights ordered by input index."""
        return json.dumps({"intercept": self.intercept, "weights": list(self.weights)})

    def terms(self, encoding: Encoding) -> dict[str, Column]:
        """Return each feature's contribution to the prediction for an encoded row."""
        weights = constant([float(weight) for weight in self.weights], "array<double>")
        columns = encoding.columns
        numeric = {
            item.feature: F.col(columns[item.feature]) * self.weights[item.input_index]
            for item in encoding.numbers
        }
        return numeric | {
            name: F.zeroifnull(F.get(weights, F.col(columns[name])))
            for name in encoding.vocabularies
        }

    def predict(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        terms = self.terms(encoding).values() if any(self.weights) else []
        return encoded.withColumn(
            output, sum_columns([F.lit(float(self.intercept)), *terms])
        )


def _constant_model(rent: float, training: TrainingSet) -> LinearModel:
    return LinearModel(rent, [0.0] * len(training.encoding.inputs))


@dataclass(frozen=True)
class MeanBaseline(Learner):
    """Predicts the mean training rent for every flat."""

    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[LinearModel]:
        return [
            _constant_model(training.rows.agg(F.avg(TARGET)).first()[0], training)
            for training in sets
        ]


@dataclass(frozen=True)
class MedianBaseline(Learner):
    """Predicts the exact median training rent for every flat."""

    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[LinearModel]:
        medians = [
            summarize(training.rows, [], TARGET, {"rent": MEDIAN}).first().rent
            for training in sets
        ]
        return list(map(_constant_model, medians, sets))


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Minimises the squared error using sufficient statistics aggregated in a single scan."""

    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return (l1, l2) for the objective SSE / 2n + l1 * sum |w| + l2 / 2 * sum w^2."""
        return 0.0, TIE_BREAKING_PENALTY

    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[LinearModel]:
        return run_concurrently(
            sets[0].table.sparkSession,
            *[partial(self._fit_one, training) for training in sets]
        )

    def _fit_one(self, training: TrainingSet) -> LinearModel:
        n_rows, mean, stddev = training.rows.agg(
            F.count("*"), F.avg(TARGET), F.stddev_pop(TARGET)
        ).first()
        if not stddev:
            return _constant_model(mean, training)
        (l1, l2), encoding = self.penalties(n_rows), training.encoding
        if len(encoding.inputs) > MAX_DENSE_INPUTS:
            num_cols = encoding.scaled_numbers()
            cat_cols = list(encoding.vocabularies)
            weights_df = fit_weights(
                training.rows, [], num_cols, cat_cols, l1 * n_rows, l2 * n_rows
            )
            intercept, *weights = (
                weight
                for _, weight in sorted(
                    weights_df.select("input_index", "weight").collect()
                )
            )
            return LinearModel(intercept, weights)

        # Compensate for Spark dividing the label by its standard deviation before it applies the L2 penalty.
        reg_param = l1 + l2 * stddev
        regression = LinearRegression(
            labelCol=TARGET,
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = regression.fit(
            encoding.with_vector(encoding.transform(training.rows)).select(
                TARGET, "features"
            )
        )
        return LinearModel(model.intercept, model.coefficients.toArray().tolist())


@dataclass(frozen=True)
class Ridge(LeastSquares):
    """Minimises SSE + penalty * sum w^2."""

    penalty: float = 1.0

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return 0.0, self.penalty / n_rows


@dataclass(frozen=True)
class ElasticNet(LeastSquares):
    """Minimises SSE / 2n + penalty * (l1_share * sum |w| + (1 - l1_share) / 2 * sum w^2)."""

    penalty: float = 1.0
    l1_share: float = 0.5

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return self.penalty * self.l1_share, self.penalty * (1 - self.l1_share)


@dataclass(frozen=True)
class Lasso(ElasticNet):
    """Minimises SSE / 2n + penalty * sum |w|, which sets the weights of weak inputs to zero."""

    l1_share: float = 1.0
