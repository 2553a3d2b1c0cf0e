import numpy as np

from meterflow.operators.medoid_fit import CUTS, fit_medoids


def test_medoids_have_the_least_cost_among_more_values_than_cuts(spark):
    """Also where values are large beside their differences, and copies share a vector."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([1e7 + c + rng.gamma(2, 1, (15 * CUTS // 4, 3)) for c in (0, 4, 9)])
    vectors = np.concatenate([vectors, vectors[:50], [[2e7, 2e7, 2e7]]])
    ids = rng.permutation(len(vectors))
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>").repartition(3)
    starts = {k: sorted((int(ids[n]), tuple(vectors[n].tolist())) for n in range(0, 7 * k, 7)) for k in (1, 2, 4)}
    for k, medoids in fit_medoids(df, starts).items():
        assert len(medoids) == k and medoids == sorted(medoids)
        centres = np.array([v for _, v in medoids])
        nearest = np.abs(vectors[:, None] - centres).sum(axis=2).argmin(axis=1)
        for c, (i, vector) in enumerate(medoids):
            members = vectors[nearest == c]
            assert vectors[ids == i].tolist() == [list(vector)]
            costs = np.array([np.abs(members - m).sum() for m in members])
            assert np.abs(members - vector).sum() <= costs.min() * (1 + 1e-8)
