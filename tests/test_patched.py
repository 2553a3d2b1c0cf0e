import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterflow.operators.consumption import consumption_job
from meterflow.operators.patched import patched_readings, segment_with_patched_readings
from meterflow.operators.reads import assemble_series_from_reads
from meterflow.operators.segments import consumption_segment_job


def by_id(df, column):
    return {r["installation_id"]: r[column] for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equal_to_the_jobs_over_patched_documents(spark, request, tmp_path, which):
    """The documents are patched one by one here, saved as a table of their own and given to the ordinary jobs."""
    root = request.getfixturevalue(which)
    reads = by_id(assemble_series_from_reads(spark, root), "readings")
    rows, counts = [], {}
    for r in consumption_job(spark, root).select("installation_id", "doc_id", "readings").collect():
        i, readings, closed = r["installation_id"], r["readings"], 0
        for p in range(1, min(97, len(readings or []))):
            if readings[p] in (None, -1) and reads.get(i) and reads[i][p - 1] != -1:
                readings[p] = reads[i][p - 1]
                closed += 1
        counts[i] = (closed, sum(v in (None, -1) for v in readings or []))
        rows.append((r["doc_id"], i, readings, None, ""))
    docs = spark.read.parquet(os.path.join(root, "meter_docs.parquet"))
    spark.createDataFrame(rows, docs.schema).write.parquet(str(tmp_path / "meter_docs.parquet"))
    for name in ("indicators", "medoids"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), tmp_path)
    status = by_id(consumption_job(spark, str(tmp_path)), "status")
    new, old = by_id(consumption_segment_job(spark, str(tmp_path)), "cluster"), by_id(consumption_segment_job(spark, root), "cluster")
    got = {r["installation_id"]: tuple(r)[1:] for r in segment_with_patched_readings(spark, root).collect()}
    assert got == {i: (status[i], *counts[i], new.get(i), old.get(i)) for i in status}
    assert any(n for n, _ in counts.values())


def test_edges_of_an_array(spark):
    docs = spark.createDataFrame([(1, [-1, -1, None, 9]), (2, None), (3, [-1] * 98), (4, [-1, 5])],
                                 "installation_id long, readings array<long>")
    series = spark.createDataFrame([(1, [7, -1] + [8] * 94), (2, [1] * 96), (3, list(range(96)))],
                                   "installation_id long, readings array<long>")
    got = {r["installation_id"]: (r["patched_readings"], r["patched"], r["gaps_left"])
           for r in patched_readings(docs, series).orderBy(F.col("installation_id")).collect()}
    assert got == {1: ([-1, 7, None, 9], 1, 2), 2: (None, 0, 0), 3: ([-1, *range(96), -1], 96, 2), 4: ([-1, 5], 0, 1)}
