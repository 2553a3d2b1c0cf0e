import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions import series as S
from meterflow.operators.consumption import approx_profile_median, consumption_job, consumption_stage
from meterflow.sources import tables

import brute

# Cases with the minimum length lowered to 2: readings, filled, consumption, status.
CASES = [
    ([10, 13, 13, 20], [10, 13, 13, 20], [3.0, 0.0, 7.0], "ok"),
    ([10, -1, 30], [10, 20, 30], [10.0, 10.0], "ok"),
    ([0, -1, 5], [0, 2, 5], [2.0, 3.0], "ok"),
    ([1, -1, 6], [1, 4, 6], [3.0, 2.0], "ok"),
    ([10, -1, -1, 20], [10, 13, 16, 20], [3.0, 3.0, 4.0], "ok"),
    ([0, -1, -1, -1, 1], [0, 0, 0, 0, 1], [0.0, 0.0, 0.0, 1.0], "ok"),
    ([-1, -1, 7, 9], [7, 7, 7, 9], [0.0, 0.0, 2.0], "ok"),
    ([7, 9, -1, -1], [7, 9, 9, 9], [2.0, 0.0, 0.0], "ok"),
    ([-1, 5, -1], [5, 5, 5], [0.0, 0.0], "ok"),
    ([10, -1, 4], [10, 7, 4], None, "negative"),
    ([10, None, 30], [10, 20, 30], [10.0, 10.0], "ok"),
    ([-1, -1], None, None, "all_missing"),
    ([5], None, None, "too_short"),
    ([], None, None, "too_short"),
    (None, None, None, "missing"),
]


def run_stage(spark, arrays, min_readings):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "installation_id long, readings array<long>")
    rows = consumption_stage(df, min_readings=min_readings).orderBy("installation_id").collect()
    return [(r["status"], r["filled"], r["consumption"]) for r in rows]


def test_unit_cases(spark):
    got = run_stage(spark, [c[0] for c in CASES], 2)
    for (readings, filled, consumption, status), (s, f, c) in zip(CASES, got):
        assert (s, f, c) == (status, filled, consumption), readings


def test_default_lengths(spark):
    got = run_stage(spark, [list(range(95)), list(range(96)), list(range(97))], 96)
    assert got[0][0] == "too_short"
    assert got[1][0] == "ok" and len(got[1][2]) == 95
    assert got[2][0] == "ok" and len(got[2][2]) == 96


series = st.lists(st.one_of(st.none(), st.just(-1), st.integers(0, 5000)), min_size=1, max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(series, min_size=1, max_size=8))
def test_matches_brute_force(spark, arrays):
    got = run_stage(spark, arrays, 1)
    assert got == [brute.stage_one(a, 1) for a in arrays]


def test_fill_laws(spark):
    rng = random.Random(7)
    arrays = []
    for _ in range(200):
        n = rng.randint(1, 30)
        base = sorted(rng.randint(0, 10_000) for _ in range(n))
        arrays.append([x if rng.random() > 0.3 else -1 for x in base])
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id long, a array<long>")
    once = S.with_filled(df, "a", "f")
    twice = S.with_filled(once, "f", "g")
    slow = df.select("id", S.fill_gaps("a", S.known_positions("a")).alias("s"))
    has_known = {r["id"] for r in df.collect() if not all(brute.is_gap(x) for x in r["a"])}
    fast = {r["id"]: r["f"] for r in once.collect()}
    assert all(fast[r["id"]] == r["s"] for r in slow.collect() if r["id"] in has_known)
    assert all(fast[i] is None for i in fast if i not in has_known)
    for r in twice.collect():
        if r["f"] is None or all(brute.is_gap(x) for x in r["a"]):
            continue
        assert len(r["f"]) == len(r["a"])
        assert all(brute.is_gap(x) or x == y for x, y in zip(r["a"], r["f"]))
        assert r["g"] == r["f"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_consumption_job_whole_table(spark, request, which):
    root = request.getfixturevalue(which)
    docs = tables.meter_docs(spark, root).collect()
    latest = {}
    for d in docs:
        if d["installation_id"] is None:
            continue
        key = (d["loaded_at"], d["doc_id"])
        if d["installation_id"] not in latest or key > latest[d["installation_id"]][0]:
            latest[d["installation_id"]] = (key, d)
    got = {r["installation_id"]: r for r in consumption_job(spark, root).collect()}
    assert set(got) == set(latest)
    for iid, (_, d) in latest.items():
        status, filled, consumption = brute.stage_one(d["readings"])
        r = got[iid]
        assert (r["doc_id"], r["status"], r["filled"], r["consumption"]) == (d["doc_id"], status, filled, consumption)
        assert r["readings"] == d["readings"]


def test_profile(spark):
    df = spark.createDataFrame([(1, [float(v) for v in range(1, 13)]), (2, [1.0] * 11), (3, [])],
                               "id long, c array<double>")
    rows = {r["id"]: r["p"] for r in S.with_profile(df, "c", "p").collect()}
    p = rows[1]
    assert p["mean"] == pytest.approx(6.5) and p["median"] == 6.5 and p["max"] == 12 and p["min"] == 1
    assert p["std"] == pytest.approx(3.452053, abs=1e-6)
    assert rows[2]["mean"] is None and rows[3]["mean"] is None and rows[2]["n"] == 11


def test_first_difference_law(spark):
    df = spark.createDataFrame([(1, [5]), (2, [3, 10, 4, 8])], "id long, f array<long>")
    rows = {r["id"]: r["d"] for r in df.select("id", S.first_difference("f").alias("d")).collect()}
    assert rows[1] == []
    assert sum(rows[2]) == 8 - 3


def test_approximate_profile_fills_each_series_once(spark, sf001):
    plan = approx_profile_median(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "rint" in line.lower()]
