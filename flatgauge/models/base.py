"""Shared model abstractions: training sets, the learner interface and the fitted model."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import PREDICTION
from flatgauge.functions.intervals import interval_bounds
from flatgauge.operators.encoding import Encoding, FeatureEncoder
from flatgauge.operators.features import derive_features
from flatgauge.operators.reshape import add_missing_columns
from flatgauge.sources.schemas import RENT_REQUESTS


class Predictor(Protocol):
    """A fitted function that predicts rent in euros from encoded features."""

    def predict(
        self, encoded_df: DataFrame, encoding: Encoding, output_col: str
    ) -> DataFrame:
        """Add predictions as `output_col` to a DataFrame already transformed by `encoding`."""


@dataclass(frozen=True)
class RentModel:
    """A fitted rent model: preprocessing, predictor and, if calibrated, the prediction interval's half-width."""

    encoding: Encoding
    predictor: Predictor
    conformal_q: float | None = None

    def transform(
        self, features_df: DataFrame, output_col: str = PREDICTION
    ) -> DataFrame:
        """Add the predicted rent to a DataFrame that already has the feature columns."""
        encoded_df = self.encoding.transform(features_df)
        return self.predictor.predict(encoded_df, self.encoding, output_col).select(
            *features_df.columns, output_col
        )

    def with_intervals(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted rent and its prediction interval. The bounds are null if the model is not calibrated."""
        return self.transform(features_df).withColumns(
            interval_bounds(PREDICTION, self.conformal_q)
        )

    def price(self, requests_df: DataFrame) -> DataFrame:
        """Score raw user requests: add missing columns as null, derive the features and apply `with_intervals`."""
        return self.with_intervals(
            derive_features(add_missing_columns(requests_df, RENT_REQUESTS))
        )


@dataclass(frozen=True)
class TrainingSet:
    """A train/holdout split of a table, with preprocessing fitted on the training rows only."""

    table: DataFrame
    is_train: Column
    encoding: Encoding

    @property
    def rows(self) -> DataFrame:
        return self.table.filter(self.is_train)

    @property
    def held_out(self) -> DataFrame:
        return self.table.filter(~self.is_train)


def build_training_sets(
    df: DataFrame,
    train_filters: Mapping[Hashable, Column],
    encoder: FeatureEncoder | None = None,
) -> dict[Hashable, TrainingSet]:
    """Build a training set for each named filter that matches at least one row.

    `df` is scanned many times, so materialize it first.
    """
    encodings = (encoder or FeatureEncoder()).fit_each(df, train_filters)
    return {
        name: TrainingSet(df, train_filters[name], encoding)
        for name, encoding in encodings.items()
    }


class Learner(ABC):
    """Base class for algorithms that fit a model of `base_rent`."""

    @abstractmethod
    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[Predictor]:
        """Fit one predictor per training set. Passing the sets together lets splits or folds share scans."""

    def fit_each(
        self, sets: Mapping[Hashable, TrainingSet]
    ) -> dict[Hashable, RentModel]:
        """Fit one model per named training set."""
        predictors = self.fit_predictors(list(sets.values())) if sets else []
        return {
            name: RentModel(sets[name].encoding, predictor)
            for name, predictor in zip(sets, predictors)
        }

    def fit(
        self, train_df: DataFrame, encoder: FeatureEncoder | None = None
    ) -> RentModel:
        """Fit the preprocessing and the model on all rows of `train_df`."""
        models = self.fit_each(
            build_training_sets(train_df, {"all": F.lit(True)}, encoder)
        )
        if not models:
            raise ValueError("There are no training rows")
        return models["all"]
