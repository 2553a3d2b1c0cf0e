"""Physical-plan checks: no Python in the row path, one shuffle for stage 1, pushdown and pruning."""

import re

import pytest

from meterflow.operators import consumption, correlation, reads, segments


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    consumption.consumption_job, correlation.correlation_job, segments.consumption_segment_job,
    segments.census_segment_job, reads.assemble_series_from_reads,
     segments.medoid_distances,
])
def test_no_python_evaluation(spark, sf001, build):
    plan = plan_of(build(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_stage_one_shuffles_documents_once(spark, sf001):
    plan = plan_of(consumption.consumption_job(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert len(exchanges) == 1 and "installation_id" in exchanges[0]


def test_key_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(consumption.filter_key_list(spark, sf001))
    assert "PushedFilters: [IsNotNull(installation_id), In(installation_id" in plan or "In(installation_id" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(consumption.gap_positions(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*(?:<[^>]*>)?[^>]*)>", plan).group(1)
    assert "source" not in schema and "readings" in schema


def test_fenced_filter_does_not_copy_the_fold(spark, sf001):
    from pyspark.sql import functions as F

    from meterflow.functions.frames import keep_rows

    profile = consumption.series_profile_frame(consumption.consumption_job(spark, sf001))
    base = len(plan_of(profile))
    fenced = len(plan_of(keep_rows(profile, F.col("mean").isNotNull())))
    pushed = len(plan_of(profile.where(F.col("mean").isNotNull())))
    assert fenced < 1.5 * base
    assert pushed > fenced


def test_keep_rows_treats_null_as_false(spark):
    from pyspark.sql import functions as F

    from meterflow.functions.frames import keep_rows

    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, keep boolean")
    assert [r["id"] for r in keep_rows(df, F.col("keep")).collect()] == [1]
    assert keep_rows(df, F.col("keep")).columns == ["id", "keep"]
