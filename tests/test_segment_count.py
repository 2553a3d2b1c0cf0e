import numpy as np
import pytest

from meterflow.operators.segment_count import compare_counts


def check(rows, ids, vectors, counts):
    """Every model is a fixed point, and its figures follow from its medoids."""
    distances = np.abs(vectors[:, None, :] - vectors[None, :, :]).sum(axis=2)
    place = {i: n for n, i in enumerate(ids)}
    assert [r["k"] for r in rows] == [k for k in counts if k <= len(np.unique(vectors, axis=0))]
    for r in rows:
        assert len(r["medoid_ids"]) == r["k"] and r["medoid_ids"] == sorted(r["medoid_ids"])
        medoids = [place[i] for i in r["medoid_ids"]]
        to_medoids = distances[:, medoids]
        nearest = to_medoids.argmin(axis=1)
        for c, medoid in enumerate(medoids):
            members = np.flatnonzero(nearest == c)
            sums = distances[np.ix_(members, members)].sum(axis=1)
            assert medoid in members and distances[medoid, members].sum() <= sums.min() * (1 + 1e-8)
        a, b = np.sort(to_medoids, axis=1)[:, :2].T
        assert r["cost"] == pytest.approx(a.sum())
        assert r["silhouette"] == pytest.approx(np.mean(np.where(b > 0, (b - a) / np.where(b > 0, b, 1), 0)))
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]]


def test_counts_are_compared_by_their_medoids(spark, tmp_path):
    rng = np.random.default_rng(6)
    centres = rng.uniform(0, 100, (4, 3))
    vectors = np.concatenate([c + rng.normal(size=(40, 3)) for c in centres] + [np.tile(centres[0], (30, 1)), [[900, 900, 900]]])
    ids = rng.permutation(1000)[:len(vectors)].tolist()
    order = np.argsort(ids)
    df = spark.createDataFrame([(ids[i], vectors[i].tolist()) for i in order], "id long, vector array<double>")
    rows = compare_counts(df, range(2, 7), str(tmp_path)).collect()
    check(rows, [ids[i] for i in order], vectors[order], range(2, 7))


def test_fewer_different_points_than_segments(spark, tmp_path):
    df = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(9)], "id long, vector array<double>")
    check(compare_counts(df, range(2, 9), str(tmp_path / "a")).collect(), list(range(9)),
          np.array([[i % 3, 1.0] for i in range(9)]), range(2, 9))
    assert compare_counts(df.limit(0), range(2, 9), str(tmp_path / "b")).collect() == []
