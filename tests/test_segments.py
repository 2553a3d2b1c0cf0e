import pytest
from pyspark.sql import functions as F

from meterflow.config import CENSUS_FEATURES, CONSUMPTION_FEATURES
from meterflow.functions import distance as D
from meterflow.operators import segments
from meterflow.sources.medoids import MedoidModel, medoid_model
from meterflow.sources.tables import CENSUS_TYPE

# The four consumption medoids, features in medoid-export order (rounded to six places).
CONSUMPTION = MedoidModel("consumption", CONSUMPTION_FEATURES, (1, 2, 3, 4), (
    (82.068457, 51.572541, 63.324098, 267.657406, 20.288783, -0.086678, -0.109552, -0.096205),
    (32.611416, 18.380371, 29.686355, 96.062545, 5.810334, -0.390953, -0.483412, -0.401545),
    (47.352487, 35.309081, 35.537126, 169.717424, 6.047105, 0.189551, 0.224192, 0.181394),
    (48.417535, 34.116979, 42.417755, 154.656472, 3.609021, 0.526865, 0.574358, 0.491218),
))

CENSUS = MedoidModel("census", CENSUS_FEATURES, (1, 2, 3), (
    (0.967888, 0.685812, 0.497111, 0.102307, 0.092867, 0.752048, 0.897470, 0.037584, 0.574140, 0.118376,
     0.022516, 0.737504),
    (0.878365, 0.734474, 0.466728, 0.051982, 0.142073, 0.988366, 0.080951, 0.913032, 0.117783, 0.870031,
     0.763346, 0.077754),
    (0.929018, 0.673509, 0.467859, 0.037755, 0.064619, 0.977804, 0.922680, 0.072448, 0.513475, 0.460325,
     0.080451, 0.118572),
))

CONSUMPTION_CASES = [
    ([80, 50, 60, 260, 20, 0, 0, 0], 1, 15.2037),
    ([30, 18, 30, 95, 6, -0.4, -0.5, -0.4], 2, 4.5848),
    ([47, 35, 36, 170, 6, 0.2, 0.2, 0.2], 3, 1.5074),
    ([48, 34, 42, 155, 4, 0.5, 0.6, 0.5], 4, 1.7481),
    ([49, 34, 43, 167, 3, 0.5, 0.5, 0.5], 4, 14.3442),
    ([48, 35, 39, 162, 5, 0.6, 0.6, 0.6], 4, 13.6604),
    ([48, 35, 39, 162, 5, 0, 0, 0], 3, 13.7791),
    ([48, 35, 39, 161.7, 5, 0.2, 0.6, 0.1], 4, 13.8965),
    ([48, 35, 39, 161.7, 5, 0.2, 0.1, 0.6], 3, 14.0372),
    ([-2, -2, -2, -2, -2, 0.5, 0.5, 0.5], 2, 195.3269),
]


def classify(spark, vectors, model):
    names = model.features
    df = spark.createDataFrame([tuple(float(x) for x in v) for v in vectors], ", ".join(f"{n} double" for n in names))
    best = D.nearest([F.col(n) for n in names], model)
    return [(r["b"]["cluster"], r["b"]["distance"]) for r in df.select(best.alias("b")).collect()]


def test_consumption_cases(spark):
    got = classify(spark, [c[0] for c in CONSUMPTION_CASES], CONSUMPTION)
    for (vec, cluster, dist), (c, d) in zip(CONSUMPTION_CASES, got):
        assert c == cluster and d == pytest.approx(dist, abs=1e-3), vec


def test_census_cases_and_self(spark):
    got = classify(spark, [[0.5] * 12, [1.0] * 12], CENSUS)
    assert got[0][0] == 3 and got[0][1] == pytest.approx(3.7145, abs=1e-3)
    assert got[1][0] == 2 and got[1][1] == pytest.approx(5.9151, abs=1e-3)
    assert [c for c, _ in classify(spark, CENSUS.vectors, CENSUS)] == [1, 2, 3]
    assert [c for c, _ in classify(spark, CONSUMPTION.vectors, CONSUMPTION)] == [1, 2, 3, 4]


def test_tie_goes_to_lowest_label(spark):
    model = MedoidModel("m", ("x",), (1, 2), ((0.0,), (2.0,)))
    df = spark.createDataFrame([(1.0,)], "x double")
    assert df.select(D.nearest([F.col("x")], model).alias("b")).first()["b"]["cluster"] == 1


def test_census_parsing(spark):
    # Made-up census records for the test: a clean one and one per kind of bad field.
    good = {f: "0.5" for f in CENSUS_FEATURES}
    records = [good, dict(good, men=" 0.5\t"), dict(good, men="0,5"), dict(good, men="nan"), dict(good, men=None),
               dict(good, men=""), dict(good, men="inf"), dict(good, men="1e-3"), None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)],
                               f"installation_id long, census {CENSUS_TYPE.simpleString()}")
    rows = {r["installation_id"]: r for r in segments.census_segments(df, CENSUS).collect()}
    vecs = {r["installation_id"]: r for r in segments.census_vector_frame(df).collect()}
    assert rows[0]["status"] == "ok" and rows[0]["cluster"] == 3
    assert rows[1]["status"] == "ok" and rows[7]["status"] == "ok"
    for i in (2, 3, 4, 5, 6):
        assert rows[i]["status"] == "invalid_features" and rows[i]["cluster"] is None
        assert vecs[i]["vector"] is None and vecs[i]["bad_fields"] == 1
    assert rows[8]["status"] == "missing" and vecs[8]["bad_fields"] is None


def test_loaded_models_classify_themselves(spark, sf001):
    for name in ("consumption", "census"):
        model = medoid_model(spark, sf001, name)
        assert [c for c, _ in classify(spark, model.vectors, model)] == list(model.labels)


def test_stage_three_matches_classification(spark, sf001):
    seg = {r["installation_id"]: (r["cluster"], r["distance"])
           for r in segments.consumption_segment_job(spark, sf001).collect()}
    cls = {r["installation_id"]: (r["cluster"], r["distance"])
           for r in segments.classify_consumption(spark, sf001).collect()}
    assert seg == cls and len(seg) > 0
    feats = {r["installation_id"]: r["features"] for r in segments.assemble_features(spark, sf001).collect()}
    model = medoid_model(spark, sf001, "consumption")
    for iid, vec in feats.items():
        dists = [sum(abs(a - b) for a, b in zip(vec, m)) for m in model.vectors]
        best = min(range(len(dists)), key=lambda k: (dists[k], model.labels[k]))
        assert seg[iid][0] == model.labels[best]
        assert seg[iid][1] == pytest.approx(dists[best], rel=1e-12)
