"""Tests for tables materialized in scratch storage."""

from flatgauge.sources.scratch import materialize_as_parquet


def test_materialized_parquet_preserves_rows_and_supports_column_pruning(spark):
    df = spark.range(9).selectExpr("id", "nullif(id % 3, 0) AS fold")
    parquet_df = materialize_as_parquet(df)
    assert parquet_df.orderBy("id").collect() == df.collect()
    assert (
        "ReadSchema: struct<fold:bigint>"
        in parquet_df.select("fold")._jdf.queryExecution().executedPlan().toString()
    )
    assert materialize_as_parquet(df.limit(0)).collect() == []
