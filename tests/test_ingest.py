import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.config import CONSUMPTION_FEATURES
from meterflow.operators.reads import quarantined_reads, write_ingested_reads
from meterflow.sources import tables
from meterflow.sources.documents import write_ingested_docs
from meterflow.sources.medoids import load_medoid_exports, load_medoids, read_medoid_csv, wide_medoids


def test_documents_split_into_current_history_quarantine(spark, odd):
    paths = write_ingested_docs(spark, odd, tempfile.mkdtemp(prefix="ingest-"))
    docs = tables.meter_docs(spark, odd)
    current, history, quarantine = (spark.read.parquet(paths[n]) for n in ("current", "history", "quarantine"))
    keyed = docs.where(F.col("installation_id").isNotNull())
    assert current.count() == keyed.select("installation_id").distinct().count()
    assert current.count() + history.count() == keyed.count()
    assert quarantine.count() == docs.count() - keyed.count()
    assert {r["reason"] for r in quarantine.collect()} <= {"no_key"}
    assert current.join(history, "doc_id").count() == 0


def test_reads_split_into_clean_and_quarantine(spark, odd):
    paths = write_ingested_reads(spark, odd, tempfile.mkdtemp(prefix="ingest-"))
    clean, quarantine = spark.read.parquet(paths["clean"]), quarantined_reads(spark, paths)
    distinct = tables.meter_reads(spark, odd).distinct().count()
    assert clean.count() + quarantine.count() == distinct
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_key", "no_reading", "bad_period"}
    assert clean.where(F.col("channel") != F.lower(F.trim("channel"))).count() == 0


def test_wide_medoid_csv(spark):
    # Made-up medoid values in the wide export format: semicolons, quoted header, decimal commas, CRLF.
    header = ";".join(f'"{name}"' for name in ("mediaConsumos", "sdConsumos", "medianaConsumos", "maxConsumos",
                                               "minConsumos", "unemploymentRateCorr", "CPIBase2015Corr",
                                               "exchangeCorr"))
    lines = [header, "1,5;2;3;4;5;-0,5;0,25;1e-3", "10;20;30;40;50;0;0;0", ""]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "medoids.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(lines))
    rows = sorted(read_medoid_csv(spark, path, CONSUMPTION_FEATURES).collect())
    assert [r["cluster"] for r in rows] == [1, 2]
    assert rows[0]["vector"] == [1.5, 2.0, 3.0, 4.0, 5.0, -0.5, 0.25, 0.001]
    assert rows[1]["vector"] == [10.0, 20.0, 30.0, 40.0, 50.0, 0.0, 0.0, 0.0]


def test_exported_medoids_are_matched_by_heading(spark, sf001):
    found = load_medoid_exports(spark, sf001).collect()
    assert len({r["file_name"] for r in found}) == 6
    for model in ("consumption", "census"):
        first = min(r["exported_at"] for r in found if r["model"] == model)
        expected = {r["cluster"]: r["vector"] for r in load_medoids(spark, sf001).collect() if r["model"] == model}
        assert {r["cluster"]: r["vector"] for r in found if r["model"] == model and r["exported_at"] == first} == expected
        # A refit moves the medoids a little, so each feature keeps its scale.
        assert all(abs(a - b) <= 0.5 * abs(a) + 0.3 for r in found if r["model"] == model
                   for a, b in zip(expected[r["cluster"]], r["vector"]))
    # Made-up files with an unreadable value, a missing field and a repeated heading.
    for content in ('"a";"b"\n1,5;x\n', '"a";"b"\n1,5\n', '"a";"a"\n1;2\n'):
        with pytest.raises(Exception, match="unreadable, missing or repeated"):
            wide_medoids(spark.createDataFrame([(content,)], "content string"), ("a", "b")).collect()
