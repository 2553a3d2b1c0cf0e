import os

from meterflow.operators.segments import consumption_segment_job
from meterflow.plans.catch_up import CatchUp
from meterflow.plans.costs import MEASURES, incremental_costs
from meterflow.sources import tables


def test_costs_follow_from_the_documents_of_each_month(spark, data_dir, tmp_path):
    """Every figure again, from the documents loaded by each month and the full stage-3 job over them."""
    root = os.path.join(data_dir, "sf0.001")
    got = {(r["run"], r["stage"]): tuple(r[m] for m in MEASURES) for r in incremental_costs(spark, root, str(tmp_path / "s")).collect()}
    catch_up = CatchUp(spark, root, str(tmp_path / "unused"))
    docs = [(r["installation_id"], r["month"]) for r in catch_up.docs.select("installation_id", "month").collect()]
    registry = {r["installation_id"] for r in tables.installations(spark, root).select("installation_id").collect()}
    full = spark.read.parquet(os.path.join(root, "meter_docs.parquet"))
    expected, meters, segments = {}, set(), set()
    for month in catch_up.months:
        seen = [i for i, m in docs if m <= month]
        queued = {i for i, m in docs if m == month}
        folder = tmp_path / str(month)
        folder.mkdir()
        ids = catch_up.docs.where(catch_up.docs["month"] <= month).select("doc_id")
        full.join(ids, "doc_id", "left_semi").write.parquet(str(folder / "meter_docs.parquet"))
        for name in ("indicators", "medoids"):
            os.symlink(os.path.join(root, f"{name}.parquet"), folder / f"{name}.parquet")
        good = {r["installation_id"] for r in consumption_segment_job(spark, str(folder)).select("installation_id").collect()}
        everyone, kept = len(set(seen)), queued & good
        expected[month, 1] = (sum(i in queued for i in seen), len(queued), len(queued & meters), len(seen), everyone)
        meters |= queued
        expected[month, 2] = (len(queued), len(queued), len(queued), everyone, everyone)
        expected[month, 3] = (len(queued), len(kept), len(kept & segments), everyone, len(good))
        segments = segments - queued | kept
        known = kept & registry
        expected[month, 4] = (len(known), len(known), len(known), len(good & registry), len(good & registry))
    assert got == expected
