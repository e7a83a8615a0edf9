"""Saving and loading of model artifacts.

A model directory contains three tables. `saved_models` stores each model's predictor as JSON and its prediction
interval half-width. `saved_scaling` and `saved_categories` define the model inputs; their rows apply to all models in
the directory unless they have a `model_name`. `features.json` lists the features required to score a flat.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flatgauge.domain import FEATURES, SERVED_MODEL
from flatgauge.models.base import Predictor, RentModel
from flatgauge.models.forest import Forest
from flatgauge.models.grouped_ridge import DENSE_TERMS, GroupedRidge
from flatgauge.models.linear import LinearModel
from flatgauge.models.normal_equations import INTERCEPT
from flatgauge.models.random_forest import StoredForest
from flatgauge.operators.encoding import (
    MAX_CATEGORIES,
    UNFITTED_SCALING,
    CategoryInput,
    Encoding,
    NumericInput,
)
from flatgauge.operators.lookup import collect_at_most, local_frame
from flatgauge.session import run_concurrently
from flatgauge.sources import files, schemas
from flatgauge.sources.versions import current_version, new_version

MODELS = "saved_models.parquet"
SCALING = "saved_scaling.parquet"
CATEGORIES = "saved_categories.parquet"
FOREST_PARTS = "forest_parts.parquet"
FEATURE_LIST = "features.json"

# Maximum number of models loaded at once from a single directory.
MAX_MODELS = 1000

NODE_COLUMNS = {
    "model_name": "string",
    "tree_no": "int",
    "node_path": "string",
    "input_index": "long",
    "threshold": "double",
    "default_left": "boolean",
    "leaf_value": "double",
    "n_rows": "long",
}


def save_model(
    spark: SparkSession, model: RentModel, output_dir: str, name: str = SERVED_MODEL
) -> None:
    """Replace the artifacts in `output_dir` with this model and its preprocessing, calibration and feature list."""
    tables = {
        MODELS: local_frame(
            spark,
            [(name, model.predictor.to_json(), model.conformal_q)],
            schemas.SAVED_MODELS,
        ),
        SCALING: local_frame(
            spark, model.encoding.numbers, schemas.SAVED_SCALING
        ).coalesce(1),
        CATEGORIES: local_frame(
            spark, model.encoding.categories, schemas.SAVED_CATEGORIES
        ).coalesce(1),
    }
    if isinstance(model.predictor, StoredForest):
        tables[FOREST_PARTS] = model.predictor.parts
    _save(spark, tables, list(model.encoding.columns), output_dir)


def save_grouped_ridge(models: GroupedRidge, output_dir: str) -> None:
    """Save each group's model under the group's name, without collecting any models to the driver."""
    model_name = F.col(models.key).cast("string").alias("model_name")
    weights_df = models.weights.table
    is_input = F.col("feature") != INTERCEPT
    sorted_weights = F.sort_array(
        F.collect_list(F.when(is_input, F.struct("input_index", "weight")))
    ).weight
    document = F.struct(
        F.max(F.when(~is_input, F.col("weight"))).alias("intercept"),
        sorted_weights.alias("weights"),
    )
    numeric_df = weights_df.filter(is_input & F.col("feature").isin(*DENSE_TERMS))
    tables = {
        MODELS: weights_df.groupBy(model_name).agg(
            F.to_json(document).alias("model_json")
        ),
        SCALING: numeric_df.join(models.scaling.table, models.scaling.keys, "left")
        .fillna(UNFITTED_SCALING)
        .withColumn("input_name", F.format_string("num__%s", "feature"))
        .select(model_name, *schemas.SAVED_SCALING.names),
        CATEGORIES: weights_df.filter(~F.col("feature").isin(*DENSE_TERMS))
        .withColumn("input_name", F.format_string("cat__%s_%s", "feature", "category"))
        .select(model_name, *schemas.SAVED_CATEGORIES.names),
    }
    _save(weights_df.sparkSession, tables, list(FEATURES), output_dir)


def _save(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    features: list[str],
    output_dir: str,
) -> None:
    with new_version(spark, output_dir) as version_dir:
        run_concurrently(
            spark,
            *[
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, df in tables.items()
            ],
        )
        files.write_text(spark, f"{version_dir}/{FEATURE_LIST}", json.dumps(features))


class ModelFolder:
    """Reader for the model artifacts at a path. All reads are pinned to the version current at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = current_version(spark, path, "saved model")

    def load(self, name: str = SERVED_MODEL) -> RentModel:
        """Load the named model for scoring."""
        model_df = self._table(MODELS, schemas.SAVED_MODELS).filter(
            F.col("model_name") == name
        )
        row, encoding = run_concurrently(
            self.spark, model_df.first, partial(self.encoding, name)
        )
        if row is None:
            raise FileNotFoundError(f"No saved model named {name} found at {self.path}")
        return RentModel(encoding, self._predictor(row), row.conformal_q)

    def predictors(self) -> dict[str, Predictor]:
        """Load all predictors, keyed by model name and sorted in code point order."""
        rows = collect_at_most(
            self._table(MODELS, schemas.SAVED_MODELS), MAX_MODELS, "saved models"
        )
        return {
            row.model_name: self._predictor(row)
            for row in sorted(rows, key=lambda row: row.model_name)
        }

    def encoding(self, name: str | None = None) -> Encoding:
        """Load the named model's preprocessing, or the shared preprocessing if no name is given."""

        def collect_inputs(table_name: str, schema: StructType) -> list[Row]:
            inputs_df = self._inputs(table_name, schema).filter(
                F.col("owner").isNull() | (F.col("owner") == name)
            )
            return collect_at_most(
                inputs_df.drop("owner"), MAX_CATEGORIES, "model inputs"
            )

        numeric_rows, category_rows = run_concurrently(
            self.spark,
            partial(collect_inputs, SCALING, schemas.SAVED_SCALING),
            partial(collect_inputs, CATEGORIES, schemas.SAVED_CATEGORIES),
        )
        return Encoding(
            map(NumericInput._make, numeric_rows),
            map(CategoryInput._make, category_rows),
        )

    def forest_nodes(self) -> DataFrame:
        """Return one row per node of every portable forest. `node_path` lists the `L`/`R` branches from the root."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in NODE_COLUMNS.items()
        )
        nodes_df = self._table(MODELS, schemas.SAVED_MODELS).mapInPandas(
            _parse_forest_nodes, schema
        )
        numeric_df = self._inputs(SCALING, schemas.SAVED_SCALING)
        category_df = self._inputs(CATEGORIES, schemas.SAVED_CATEGORIES)
        inputs_df = numeric_df.unionByName(
            category_df, allowMissingColumns=True
        ).select("owner", "input_index", "input_name")
        applies_to_model = F.col("owner").isNull() | (
            F.col("owner") == F.col("model_name")
        )
        joined_df = nodes_df.join(
            inputs_df,
            (nodes_df.input_index == inputs_df.input_index) & applies_to_model,
            "left",
        )
        return joined_df.select(
            *[name.replace("input_index", "input_name") for name in NODE_COLUMNS]
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.require_path(self.spark, f"{self.path}/{name}", "saved model")
        )

    def _inputs(self, name: str, schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField("model_name", schemas.TEXT)])
        return self._table(name, read_schema).withColumnRenamed("model_name", "owner")

    def _predictor(self, row: Row) -> Predictor:
        document = json.loads(row.model_json)
        if "trees" in document:
            return Forest.from_document(document)
        if "random_forest" in document:
            return StoredForest(
                self.spark.read.parquet(f"{self.path}/{FOREST_PARTS}"),
                **document["random_forest"],
            )
        return LinearModel(document["intercept"], document["weights"])


def load_model(spark: SparkSession, path: str, name: str = SERVED_MODEL) -> RentModel:
    """Load the named model from a directory. Raises `FileNotFoundError` if it does not exist."""
    return ModelFolder(spark, path).load(name)


def _parse_forest_nodes(models: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for name, model_json in (
        row for batch in models for row in zip(batch.model_name, batch.model_json)
    ):
        document, rows = json.loads(model_json), []
        for tree_no, tree in enumerate(
            Forest.from_document(document).trees if "trees" in document else []
        ):
            paths = {0: ""}
            for node_index, node in enumerate(tree):
                rows.append(
                    (
                        name,
                        tree_no,
                        paths[node_index],
                        *(node.test or [None] * 3),
                        node.value,
                        node.n_rows,
                    )
                )
                paths |= {
                    node.left: paths[node_index] + "L",
                    node.right: paths[node_index] + "R",
                }
        yield pd.DataFrame(rows, columns=list(NODE_COLUMNS), dtype=object)
