import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterflow.operators import consumption, correlation, queues, segments
from meterflow.plans import stage_jobs
from meterflow.plans.incremental import IncrementalRun, same_rows
from meterflow.sources import tables

JOBS = [
    (stage_jobs.save_consumption, consumption.consumption_job),
    (stage_jobs.save_correlations, correlation.correlation_job),
    (stage_jobs.save_consumption_segments, segments.consumption_segment_job),
    (stage_jobs.save_census_segments, segments.census_segment_job),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_jobs_save_their_rows_and_move_the_queues(spark, request, tmp_path, which):
    root, folder = request.getfixturevalue(which), str(tmp_path / "tables")
    for stage, (save, rows) in enumerate(JOBS, 1):
        saved, expected = save(spark, root, folder), rows(spark, root)
        assert saved.columns == expected.columns
        assert same_rows(saved, expected)
        queue = IncrementalRun(spark, root, folder).queue()
        assert queue.where(F.col("stage") == stage).count() == 0
        if stage < 4:
            waiting = queue.where(F.col("stage") == stage + 1).select("installation_id")
            assert expected.select("installation_id").join(waiting, "installation_id", "left_anti").count() == 0


def test_queue_advances_after_the_results_are_written(spark, odd, tmp_path):
    folder = str(tmp_path / "tables")
    queue = stage_jobs.save_advanced_queue(spark, odd, folder)
    assert same_rows(queue, queues.queue_advance(spark, odd))
    expected = consumption.consumption_job(spark, odd).join(
        queues.queue_lookup(spark, odd, 1), "installation_id", "left_semi")
    assert same_rows(IncrementalRun(spark, odd, folder).meters().select(expected.columns), expected)


def test_stages_of_one_folder_keep_each_others_results(spark, sf001, tmp_path):
    """Stage 3 after stage 4, and both again: census and consumption results stay side by side."""
    folder = str(tmp_path / "tables")
    census, segments_of = segments.census_segment_job(spark, sf001), segments.consumption_segment_job(spark, sf001)
    for save in (stage_jobs.save_census_segments, stage_jobs.save_consumption_segments) * 2:
        save(spark, sf001, folder)
    table = IncrementalRun(spark, sf001, folder).segments()
    assert same_rows(table.where("census_status IS NOT NULL").select(
        "installation_id", F.col("census_status").alias("status"), F.col("census_cluster").alias("cluster"),
        F.col("census_distance").alias("distance")), census)
    assert same_rows(table.where("consumption_cluster IS NOT NULL").select(
        "installation_id", F.col("consumption_cluster").alias("cluster")), segments_of.select("installation_id", "cluster"))
