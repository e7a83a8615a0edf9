"""Streaming jobs that run until all available input files in a data directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from flatgauge.domain import DRIFT_FEATURES
from flatgauge.plans.inputs import CITY, city_flats, table_path
from flatgauge.sources.scratch import materialize, new_folder
from flatgauge.streaming.drift import daily_drift_table, start_drift_stream
from flatgauge.streaming.errors import daily_errors_table, start_error_stream
from flatgauge.streaming.feed import estimates_table, start_feed_stream
from flatgauge.streaming.requests import read_answers, start_request_stream


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score or reject each incoming request exactly once and return the responses."""
    output_dir = new_folder(spark, "request-stream")
    start_request_stream(
        spark, table_path(data_dir, "rent_requests"), data_dir, output_dir
    ).awaitTermination()
    return read_answers(spark, output_dir)


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the drift status per day and feature from the request log."""
    output_dir = new_folder(spark, "drift-stream")
    train_df = materialize(city_flats(spark, data_dir, *DRIFT_FEATURES))
    start_drift_stream(
        spark, table_path(data_dir, "request_log"), train_df, output_dir
    ).awaitTermination()
    return daily_drift_table(output_dir).read(spark)


def stream_live_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute error metrics per day, live model and district from scored offers."""
    output_dir = new_folder(spark, "error-stream")
    start_error_stream(
        spark, table_path(data_dir, "past_estimates"), output_dir
    ).awaitTermination()
    return daily_errors_table(output_dir).read(spark)


def stream_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score new or updated listings from the raw feed and return their latest rent estimates."""
    output_dir = new_folder(spark, "feed-stream")
    start_feed_stream(
        spark, table_path(data_dir, "listing_feed"), data_dir, output_dir, CITY
    ).awaitTermination()
    return estimates_table(output_dir).read(spark).drop("changed_at")
