"""Tests that results are unchanged when part of every shuffle is recomputed after simulated executor loss."""

import pytest

from flatgauge.llm import queries
from flatgauge.session import overriding

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
JOB_GROUP_PROPERTY = "spark.jobGroup.id"


def remove_one_map_output_per_shuffle(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffles = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if shuffle.numAvailableMapOutputs():
            shuffle.removeMapOutput(0, shuffle_server_id)


def count_executed_stages(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        bool(info and info.numCompletedTasks)
        for info in map(tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.substring_dedup,
        queries.best_fit_packing,
        queries.embedding_near_dedup,
        queries.minhash_near_dedup,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_recomputation(
    spark, small_dir, query
):
    with overriding(spark, FORCE_SHUFFLE_CONF):
        result_df = query(spark, small_dir)
        expected = sorted(result_df.collect())
        remove_one_map_output_per_shuffle(spark)
        spark.sparkContext.setLocalProperty(JOB_GROUP_PROPERTY, query.__name__)
        try:
            assert sorted(result_df.collect()) == expected
        finally:
            spark.sparkContext.setLocalProperty(JOB_GROUP_PROPERTY, None)
    assert count_executed_stages(spark, query.__name__) > 1
