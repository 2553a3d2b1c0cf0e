import random

import pytest

from meterflow.operators.correlation import indicator_correlations_long
from meterflow.operators.significance import adjusted_p_values, significant_correlations


def adjusted_by_hand(values):
    """The rule as it is written: for each rank, the least N * p / j from there on."""
    ranked = sorted(values)
    n = len(ranked)
    return {p: min(1.0, *(n * ranked[j] / (j + 1) for j in range(ranked.index(p), n))) for p in set(ranked)}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_adjusted_values_equal_the_rule(spark, tmp_path, partitions):
    rng = random.Random(4)
    tests = {"even": [rng.random() for _ in range(300)], "small": [rng.random() ** 6 for _ in range(200)],
             "ties": [0.01] * 150 + [0.5] * 20 + [0.0, 1.0], "one": [0.3]}
    rows = [(i, name, p) for name, values in tests.items() for i, p in enumerate(values)]
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = spark.createDataFrame(rows, "id long, name string, p double")
        got = adjusted_p_values(df, "name", "p", "id", str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert spark.read.parquet(str(tmp_path / "ranges")).select("_range").distinct().count() == int(partitions)
    assert len(got) == len(rows)
    expected = {name: adjusted_by_hand(values) for name, values in tests.items()}
    for r in got:
        assert r["p_adjusted"] == pytest.approx(expected[r["name"]][r["p"]], rel=1e-12)
        assert r["p_adjusted"] >= r["p"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_correlations_are_judged_per_indicator(spark, request, which):
    root = request.getfixturevalue(which)
    tests = [r for r in indicator_correlations_long(spark, root).collect() if r["p"] is not None]
    got = {(r["installation_id"], r["indicator"]): r for r in significant_correlations(spark, root).collect()}
    assert len(got) == len(tests)
    by_indicator = {}
    for r in tests:
        by_indicator.setdefault(r["indicator"], []).append(r["p"])
    expected = {name: adjusted_by_hand(values) for name, values in by_indicator.items()}
    for r in tests:
        found = got[r["installation_id"], r["indicator"]]
        assert found["r"] == r["r"] and found["p_adjusted"] == pytest.approx(expected[r["indicator"]][r["p"]], rel=1e-9)
        assert found["significant"] == (found["p_adjusted"] <= 0.05)


def test_no_tests_at_all(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, name string, p double")
    assert adjusted_p_values(empty, "name", "p", "id", str(tmp_path)).collect() == []
