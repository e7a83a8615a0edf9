"""The JSON Lines log of scored requests, written during scoring and read by the drift checks."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import PREDICTION
from flatgauge.operators.reshape import prevent_inlining
from flatgauge.sources import files, schemas
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import appended_parts

# Maps each column name to its JSON key and Spark SQL type.
FIELDS = {
    "logged_at": ("ts", "timestamp_ntz"),
    "living_space": ("livingSpace", "double"),
    "rooms": ("rooms", "double"),
    "floor_no": ("floor", "int"),
    "year_constructed": ("yearConstructed", "int"),
    "geo_plz": ("geo_plz", "string"),
    "geo_bln": ("geo_bln", "string"),
    "heating_type": ("heatingType", "string"),
    "flat_condition": ("condition", "string"),
    "has_kitchen": ("hasKitchen", "boolean"),
    "has_balcony": ("hasBalcony", "boolean"),
    "has_garden": ("hasGarden", "boolean"),
    "cellar": ("cellar", "boolean"),
    "prediction": ("prediction", "double"),
}

# Types that are serialized as JSON strings in the log.
TEXT_TYPES = ("string", "timestamp_ntz")

UTC_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_KEY = "end_of_line"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log as a `json_line` column from a Parquet table, plain text files or the parts appended by scoring."""
    if path.endswith(".parquet"):
        return read_table(spark, path, schemas.REQUEST_LOG, "request log")
    parts = appended_parts(spark, files.require_path(spark, path, "request log"))
    return spark.read.text(list(parts.values()) or path).toDF("json_line")


def parse_log(
    log_df: DataFrame, columns: Sequence[str] = tuple(FIELDS), int_type: str = "int"
) -> DataFrame:
    """Parse the given columns from each line and add `readable`, which is true if the line is exactly one JSON object.

    Values of the wrong JSON type become null. To detect them, string fields are parsed as variants, since Spark would
    otherwise coerce any value to a string. Spark's parser also ignores anything after the first object, so each line
    is wrapped in an array with a sentinel object containing the line's hash. The sentinel is parsed as the second
    element only if the line has no trailing content.

    Integer columns accept only integer literals, unless `int_type` is "double".
    """
    selected = {name: field for name, field in FIELDS.items() if name in columns}
    fields = {
        name: (key, int_type if dtype == "int" else dtype)
        for name, (key, dtype) in selected.items()
    }
    line = F.col("json_line")
    items = F.col("_items")
    line_hash = F.xxhash64("json_line")
    json_array = F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{END_KEY}":'),
        line_hash.cast("string"),
        F.lit("}]"),
    )
    schema_fields = [(END_KEY, "long"), *fields.values()]
    ddl = ", ".join(
        f"`{key}` {'variant' if dtype in TEXT_TYPES else dtype}"
        for key, dtype in schema_fields
    )
    parsed_df = log_df.withColumn(
        "_items",
        prevent_inlining(F.from_json(json_array, f"array<struct<{ddl}>>", STRICT_JSON)),
    )
    is_single_object = (F.size(items) == 2) & (F.get(items, 1)[END_KEY] == line_hash)
    entries_df = parsed_df.withColumn(
        "_entry", F.when(is_single_object, F.get(items, 0))
    )
    typed_cols = [
        _cast_json_value(F.col("_entry")[key], dtype).alias(name)
        for name, (key, dtype) in fields.items()
    ]
    return entries_df.select(
        *log_df.columns, F.col("_entry").isNotNull().alias("readable"), *typed_cols
    )


def format_log(scored_df: DataFrame) -> DataFrame:
    """Serialize each scored request as a JSON log line with the current UTC timestamp."""
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    timestamped_df = scored_df.withColumns(
        {"logged_at": F.lit(now.isoformat()), "prediction": F.col(PREDICTION)}
    )
    entry = F.struct(*[F.col(name).alias(key) for name, (key, _) in FIELDS.items()])
    return timestamped_df.select(
        F.to_json(entry, {"ignoreNullFields": "false"}).alias("json_line")
    )


def _cast_json_value(value: Column, dtype: str) -> Column:
    if dtype not in TEXT_TYPES:
        return value
    text = value.cast("string")
    is_valid = (
        F.schema_of_variant(value) == "STRING"
        if dtype == "string"
        else text.rlike(UTC_TIME)
    )
    return F.when(is_valid, text.try_cast(dtype))
