import numpy as np
import pytest

from meterflow.llm.whitening import scatter, whiten


def test_popcounts_give_exact_products():
    rng = np.random.default_rng(5)
    columns = rng.integers(0, 1 << rng.integers(1, 20, size=9)[:, None], size=(9, 1003))
    columns[4] = 0
    assert (scatter(columns) == columns @ columns.T).all()
    assert (scatter(columns[:, :0]) == 0).all()


def test_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([4, 3, 2, 1, .5, .3])).round(3).tolist()
    vectors += vectors[:1] * 40
    rows = list(enumerate(vectors)) + [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6),
                                       (1003, [float("inf")] * 6), (1004, []), (None, vectors[1])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "key long, v array<double>, x int").repartition(4)
    got = whiten(df, "key", "v", components=4).toPandas()
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(got) == 4 * (len(vectors) + 1) and got["id"].isna().sum() == 4
    known = got.dropna().sort_values(["id", "component"])
    assert np.allclose(np.abs(known["whitened"].to_numpy().reshape(-1, 4)), np.abs(values), atol=1e-9)
    assert (known["deviation"].to_numpy()[::4] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(known["explained"][:4], variances[::-1][:4] / variances.sum())
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12


def test_flat_and_empty_tables_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], "id long, v array<float>"), "id", "v").collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, v array<float>"), "id", "v").collect() == []


def test_directions_without_variance_are_left_out(spark):
    df = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "id long, v array<double>")
    assert {r["component"] for r in whiten(df, "id", "v").collect()} == {1}


def test_unequal_lengths_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    with pytest.raises(ValueError, match="equal lengths"):
        whiten(df, "id", "v")
