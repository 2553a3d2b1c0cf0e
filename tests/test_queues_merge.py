import tempfile

import pytest

from meterflow.operators import merge, queues
from meterflow.operators.centroids import group_medians, kmedoids, member_costs
from meterflow.sources.medoids import MedoidModel

CONTROL = ("doc_id string, status string, needs_interpolation array<bigint>, needs_macro_correlations array<bigint>, "
           "needs_consumption_classification array<bigint>, needs_census_classification array<bigint>, "
           "updated_at timestamp")


def test_queue_from_control_and_distinct_ids(spark):
    control = spark.createDataFrame([
        ("a", "Pending", [1, 2, 2], [9], None, []),
        ("b", None, [2, 3], None, [], None),
        ("c", "done", [], None, None, None),
        ("d", "done", None, None, None, [None, 4]),
    ], CONTROL.rsplit(",", 1)[0])
    q = {(r["stage"], r["installation_id"]): r["docs"] for r in queues.queue_from_control_frame(control).collect()}
    assert q == {(1, 1): 1, (1, 2): 2, (1, 3): 1, (2, 9): 1, (4, 4): 1}


def test_queue_advance_keeps_waiting_ids_and_is_idempotent(spark):
    queue = spark.createDataFrame([(1, 1), (1, 2), (2, 9)], "stage int, installation_id bigint")
    consumed = spark.createDataFrame([(1,), (2,)], "installation_id bigint")
    once = queues.advance_queue(queue, 1, consumed, consumed)
    twice = queues.advance_queue(once, 1, consumed, consumed)
    expected = [(2, 1), (2, 2), (2, 9)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_queue_replace_clears_with_empty_list(spark):
    queue = spark.createDataFrame([(1, 1), (1, 2), (2, 9)], "stage int, installation_id bigint")
    empty = spark.createDataFrame([], "installation_id bigint")
    assert sorted(tuple(r) for r in queues.queue_replace(queue, 1, empty).collect()) == [(2, 9)]


def test_merge_by_key(spark):
    target = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], "id long, a long, b string")
    update = spark.createDataFrame([(2, None), (3, 30)], "id long, a long")
    once = merge.merge_by_key(target, update, "id")
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 10, "x"), (2, None, "y"), (3, 30, None)]
    again = merge.merge_by_key(once, update, "id")
    assert sorted(tuple(r) for r in again.collect()) == got
    with pytest.raises(merge.RepeatedUpdateKey):
        merge.merge_by_key(target, update.unionByName(update), "id")


def test_append_run_never_touches_earlier_runs(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    rows = spark.createDataFrame([(1, 2)], "installation_id long, cluster int")
    merge.append_run(spark, path, rows, 1)
    merge.append_run(spark, path, rows, 2)
    merge.append_run(spark, path, rows, 2)
    got = sorted(tuple(r) for r in merge.read_history(spark, path, ["installation_id", "cluster"]).collect())
    assert got == [(1, 1, 2), (2, 1, 2)]


def test_group_medians_exact(spark):
    import random
    rng = random.Random(3)
    data = [(g, float(rng.randint(0, 50))) for g in range(3) for _ in range(rng.randint(1, 400))]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r["g"]: r["median"] for r in group_medians(df, ["g"], accuracy=100).collect()}
    for g in range(3):
        vals = sorted(v for k, v in data if k == g)
        n = len(vals)
        assert got[g] == (vals[(n - 1) // 2] + vals[n // 2]) / 2


def test_group_medians_of_mostly_equal_values(spark):
    data = [(1, 7.0)] * 900 + [(1, float(i)) for i in range(100)] + [(2, 1.0), (2, 4.0)]
    got = {r["g"]: r["median"] for r in group_medians(spark.createDataFrame(data, "g int, v double"), ["g"]).collect()}
    assert got == {1: 7.0, 2: 2.5}


def test_kmedoids_keeps_its_clusters_among_repeated_points(spark):
    """Every seed gets a point of its own, although the nearest ones all share a vector already taken."""
    df = spark.createDataFrame([(i, [0.0]) for i in range(9)] + [(9, [5.0])], "id long, vector array<double>")
    seeds = MedoidModel("t", ("a",), (1, 2), ((0.0,), (0.5,)))
    out = {r["installation_id"]: r["medoid_id"] for r in kmedoids(df, seeds, tempfile.mkdtemp(prefix="km-")).collect()}
    assert out == {i: 0 for i in range(9)} | {9: 9}


def test_member_costs_brute_force(spark):
    pts = [(i, [float(i % 5), float(i * 3 % 7)]) for i in range(20)]
    df = spark.createDataFrame([(i, v, i % 2) for i, v in pts], "id long, vector array<double>, medoid_id long")
    for buckets in (64, 3):
        got = {r["id"]: r["cost"] for r in member_costs(df, buckets).collect()}
        for i, v in pts:
            members = [w for j, w in pts if j % 2 == i % 2]
            assert got[i] == pytest.approx(sum(abs(a - b) for w in members for a, b in zip(v, w)))


def test_kmedoids_fixed_point(spark):
    import random
    rng = random.Random(11)
    pts = [(i, [rng.uniform(0, 10), rng.uniform(0, 10)]) for i in range(60)]
    df = spark.createDataFrame(pts, "id long, vector array<double>")
    seeds = MedoidModel("t", ("a", "b"), (1, 2, 3), ((1.0, 1.0), (5.0, 5.0), (9.0, 9.0)))
    out = {r["installation_id"]: (r["medoid_id"], r["distance"])
           for r in kmedoids(df, seeds, tempfile.mkdtemp(prefix="km-")).collect()}
    vec = dict(pts)
    medoids = sorted({m for m, _ in out.values()})
    assert len(medoids) == 3 and all(m in vec for m in medoids)

    def dist(a, b):
        return sum(abs(x - y) for x, y in zip(vec[a], vec[b]))

    for i, (m, d) in out.items():
        best = min(medoids, key=lambda k: (dist(i, k), k))
        assert m == best and d == pytest.approx(dist(i, m))
    for m in medoids:
        members = [i for i, (k, _) in out.items() if k == m]
        cost = sum(dist(m, j) for j in members)
        assert all(cost <= sum(dist(c, j) for j in members) + 1e-9 for c in members)
