"""Train one model per region in a single job, since a model is only valid for the region it was trained on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import PREDICTION, REGION, TARGET
from flatgauge.models.grouped_ridge import GroupedRidge
from flatgauge.operators.cleaning import ListingCleaner
from flatgauge.operators.lookup import Lookup
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.operators.splits import Split
from flatgauge.session import run_concurrently
from flatgauge.sources.artifacts import save_grouped_ridge
from flatgauge.sources.tables import read_export
from flatgauge.sources.versions import publish


def train_per_region(
    spark: SparkSession, listings: str, output: str, split: Split, key: str = REGION
) -> DataFrame:
    """Clean and preprocess listings, then fit, save and evaluate a ridge model per region, keyed by region name.

    Returns the test MAE of the model and of a median-training-rent baseline for each region with rows in both splits.
    """
    raw_listings = read_export(spark, listings).filter(F.col(key).isNotNull())
    table = publish(
        ListingCleaner(raw_listings, [key]).modelling_table(),
        f"{output}/modelling_table",
    )
    is_test = split.is_test(table)
    train_df = table.filter(~is_test)
    models, medians = run_concurrently(
        spark,
        lambda: GroupedRidge.fit(train_df, key),
        lambda: Lookup.of(
            summarize(train_df, [key], TARGET, {"median_rent": MEDIAN}), [key]
        ),
    )
    scored, _ = run_concurrently(
        spark,
        lambda: models.transform(medians.attach(table.filter(is_test))),
        lambda: save_grouped_ridge(models, f"{output}/model"),
    )
    error_metrics = scored.groupBy(key, F.col("n").alias("n_train")).agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col(TARGET) - F.col("median_rent"))).alias("baseline_mae"),
        F.avg(F.abs(F.col(TARGET) - F.col(PREDICTION))).alias("ridge_mae"),
    )
    report = error_metrics.join(models.input_counts(), key)
    return report.select(
        key, "n_train", "n_test", "n_inputs", "baseline_mae", "ridge_mae"
    )
