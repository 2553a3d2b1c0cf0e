import datetime as dt

import pytest

from meterflow.config import CENSUS_FEATURES, CONSUMPTION_FEATURES
from meterflow.operators.segments import drop_incomplete_features
from meterflow.sources.medoids import MedoidModel, newest_exported_model
from meterflow.sources.tables import SCHEMAS


def csv(headings, rows, end="\r\n"):
    lines = [";".join(f'"{h}"' for h in headings), *(";".join(str(v).replace(".", ",") for v in row) for row in rows)]
    return end.join(lines) + end


def save(spark, tmp_path, files):
    rows = [(name, model, dt.datetime(2023, 1, day), content) for name, model, day, content in files]
    spark.createDataFrame(rows, SCHEMAS["medoid_exports"]).write.mode("overwrite").parquet(str(tmp_path / "medoid_exports.parquet"))
    return str(tmp_path)


def test_the_newest_file_counts_and_empty_lines_do_not(spark, tmp_path):
    backwards = list(CONSUMPTION_FEATURES)[::-1]
    newest = csv(backwards, [range(8), range(10, 18)], "\n").replace("\n10;", "\n \n\n10;")
    census = csv(["census." + f for f in CENSUS_FEATURES], [[0.5] * 12])
    root = save(spark, tmp_path, [("b", "consumption", 5, newest), ("a", "consumption", 5, "broken"),
                                  ("c", "consumption", 4, "older"), ("d", "census", 1, census)])
    assert newest_exported_model(spark, root, "consumption") == MedoidModel(
        "consumption", CONSUMPTION_FEATURES, (1, 2), (tuple(map(float, range(7, -1, -1))), tuple(map(float, range(17, 9, -1)))))
    assert newest_exported_model(spark, root, "census").vectors == ((0.5,) * 12,)


@pytest.mark.parametrize("content", [
    csv(CONSUMPTION_FEATURES[:-1], [range(7)]), csv([*CONSUMPTION_FEATURES[:-1], "mean"], [range(8)]),
    csv(CONSUMPTION_FEATURES, [[*range(7), "x"]]), csv(CONSUMPTION_FEATURES, [[*range(7), "NaN"]]), csv(CONSUMPTION_FEATURES, [])])
def test_unusable_files_fail(spark, tmp_path, content):
    root = save(spark, tmp_path, [("a", "consumption", 1, content)])
    with pytest.raises(Exception, match="medoid"):
        newest_exported_model(spark, root, "consumption")
