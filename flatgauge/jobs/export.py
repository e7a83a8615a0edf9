"""Export artifacts for serving a model outside Spark."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flatgauge.domain import FORM_FIELDS, SERVED_MODEL
from flatgauge.models.base import RentModel
from flatgauge.models.forest import Forest
from flatgauge.operators.encoding import MAX_CATEGORIES, rank_categories
from flatgauge.operators.lookup import collect_at_most
from flatgauge.sources import files
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.tables import read_modelling_table
from flatgauge.sources.versions import current_version, new_version, publish

OPTIONS_FILE = "options.json"
FOREST_FILE = f"{SERVED_MODEL}_trees.json"


def export_assets(
    spark: SparkSession, table: str, model: str, output: str
) -> DataFrame:
    """Publish a new version of the portable forest and the form's drop-down options under `output`.

    The current files are always `forest/final_model_trees.json` and `options/options.json`. Previous versions are
    retained alongside them in numbered directories.
    """
    export_forest(spark, load_model(spark, model), f"{output}/forest")
    return export_options(read_modelling_table(spark, table), output)


def export_options(train_df: DataFrame, output: str) -> DataFrame:
    """Write each form field's distinct categories in the training data, as a table and as a single JSON object."""
    spark = train_df.sparkSession
    ranked = rank_categories(train_df, FORM_FIELDS).toDF(
        "field", "option_value", "place"
    )
    options = publish(ranked, f"{output}/option_table")
    rows = sorted(
        collect_at_most(options, MAX_CATEGORIES, "form options"),
        key=lambda row: row.place,
    )
    options_by_field = {
        field: [row.option_value for row in rows if row.field == field]
        for field in FORM_FIELDS
    }
    _publish_file(
        spark,
        f"{output}/options",
        OPTIONS_FILE,
        json.dumps(options_by_field, ensure_ascii=False),
    )
    return options


def export_forest(spark: SparkSession, model: RentModel, output: str) -> None:
    """Write a boosted model's trees and log-target flag as one JSON file."""
    if not isinstance(model.predictor, Forest):
        raise ValueError("Only boosted trees can be exported as a portable forest")
    _publish_file(spark, output, FOREST_FILE, model.predictor.to_json())


def _publish_file(spark: SparkSession, output: str, filename: str, text: str) -> None:
    with new_version(spark, output) as version_dir:
        files.write_text(spark, f"{version_dir}/{filename}", text)
    files.overwrite_text(spark, f"{output}/{filename}", text)


def import_forest(spark: SparkSession, forest_path: str, model: str) -> RentModel:
    """Load an exported forest and combine it with the preprocessing and calibration saved at `model`."""
    text = files.read_text(
        spark, f"{current_version(spark, forest_path, 'exported forest')}/{FOREST_FILE}"
    )
    return replace(
        load_model(spark, model), predictor=Forest.from_document(json.loads(text))
    )
