import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.operators.queues import queue_from_control
from meterflow.operators.reads import assemble_series, clean_reads
from meterflow.plans.incremental import same_rows
from meterflow.sources import tables
from meterflow.sources.documents import ingest_meter_docs
from meterflow.streaming import common
from meterflow.streaming import documents as D
from meterflow.streaming import reads as R


def split_table(spark, root, name, parts, order, by_time=None):
    """Copy one table into `parts` files, so a stream sees several batches.

    Files are cut by hash of `order` (any arrival order) or, with `by_time`,
    into consecutive ranges of that timestamp (arrival in that order).
    """
    out = tempfile.mkdtemp(prefix="stream-src-")
    df = tables.read_table(spark, root, name)
    if by_time:
        rank = F.percent_rank().over(Window.orderBy(by_time))
        df = df.withColumn("_part", F.least(F.floor(rank * parts), F.lit(parts - 1)).cast("long"))
    else:
        df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for p in range(parts):
        part = df.where(F.col("_part") == p).drop("_part").toArrow()
        pq.write_table(part, os.path.join(out, f"{name}-{p}.parquet"))
    return out


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_read_series_stream_equals_batch(spark, sf001):
    src = split_table(spark, sf001, "meter_reads", 3, [], by_time="ingested_at")
    job = R.ReadSeriesStream(spark, tempfile.mkdtemp(prefix="state-"))
    job.run(src, files_per_trigger=1)
    on_time = tables.meter_reads(spark, sf001).where(~R.is_late())
    expected = assemble_series(clean_reads(on_time))
    cols = ["installation_id", "readings", "reads"]
    assert rows(job.series.latest(), cols) == rows(expected, cols)
    pairs = R.consumption_pairs(expected)
    assert rows(job.consumption.latest(), ["installation_id", "period", "consumption"]) == rows(
        pairs, ["installation_id", "period", "consumption"])


def test_read_streams_resume_and_accept_any_order(spark, sf001, tmp_path):
    """A stream stopped after one file, then given older, newer and repeated reads, ends like one over the whole table."""
    src = split_table(spark, sf001, "meter_reads", 3, [], by_time="ingested_at")
    files = [os.path.join(src, f"meter_reads-{p}.parquet") for p in range(3)]
    root = tmp_path / "arriving"
    root.mkdir()
    streams = (R.stream_reads_to_series, R.stream_late_reads_quarantine, R.telemetry_daily_usage)
    for name, source in (("b", files[1]), ("a", files[0]), ("again", files[1]), ("c", files[2])):
        pq.write_table(pq.read_table(source), root / f"meter_reads-{name}.parquet")
        if name != "again":
            resumed = [s(spark, str(root), str(tmp_path / s.__name__)) for s in streams]
    for stream, got in zip(streams, resumed):
        expected = stream(spark, sf001)
        assert expected.count() > 0
        assert same_rows(got, expected)


def test_late_quarantine_is_distinct_late_rows(spark, sf001):
    got = R.stream_late_reads_quarantine(spark, sf001)
    raw = tables.meter_reads(spark, sf001)
    late = raw.where(R.is_late()).distinct()
    assert got.count() == late.count()
    assert got.where(F.col("days_late") < 0).count() == 0


def test_docs_stream_equals_ingest(spark, sf001):
    src = split_table(spark, sf001, "meter_docs", 3, ["doc_id"])
    job = D.CurrentDocsStream(spark, tempfile.mkdtemp(prefix="state-"))
    job.run(src, files_per_trigger=1)
    cols = ["installation_id", "doc_id", "readings", "loaded_at", "source", "versions"]
    assert rows(job.current.latest(), cols) == rows(ingest_meter_docs(spark, sf001), cols)
    assert job.quarantine.all().count() == tables.meter_docs(spark, sf001).where(
        F.col("installation_id").isNull()).count()


def test_queue_stream_equals_batch(spark, sf001):
    cols = ["stage", "installation_id", "docs"]
    assert rows(D.stream_queue_ingest(spark, sf001), cols) == rows(queue_from_control(spark, sf001), cols)


def test_telemetry_daily_usage(spark, sf001):
    got = {(r["installation_id"], r["day"]): r for r in R.telemetry_daily_usage(spark, sf001).collect()}
    reads = R.telemetry_reads(tables.meter_reads(spark, sf001)).distinct().collect()
    groups = {}
    for r in reads:
        groups.setdefault((r["installation_id"], r["day"]), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        first = min(members, key=lambda r: (r["read_at"], -r["reading"]))
        last = max(members, key=lambda r: (r["read_at"], r["reading"]))
        g = got[key]
        assert (g["reads"], g["first_reading"], g["last_reading"]) == (len(members), first["reading"], last["reading"])
        assert g["usage"] == last["reading"] - first["reading"]


def test_stream_reads_a_table_kept_as_a_folder(spark, sf001, tmp_path):
    table = spark.read.parquet(os.path.join(sf001, "meter_docs.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "meter_docs.parquet"))
    for number, root in enumerate((sf001, str(tmp_path))):
        query = (common.read_stream(spark, root, "meter_docs").writeStream.format("memory").queryName(f"folder_{number}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"folder_{number}").count() == table.count()
    with pytest.raises(FileNotFoundError):
        common.read_stream(spark, str(tmp_path), "meter_reads")
