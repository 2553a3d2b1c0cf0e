import numpy as np
import pytest

from meterflow.config import INDICATORS
from meterflow.operators.consumption import consumption_job
from meterflow.operators.lagged import MAX_LAG, lagged_correlations, lagged_indicator_correlations
from meterflow.sources import tables
from meterflow.sources.indicators import indicator_window, latest_revisions


def r_of(x, y):
    """Pearson's coefficient from the paired values themselves."""
    if any(v is None for v in y) or min(x) == max(x) or min(y) == max(y):
        return None
    return float(np.corrcoef(x, y)[0, 1])


def check(rows, series, indicators):
    got = {(r["installation_id"], r["indicator"]): r for r in rows}
    assert len(got) == len(series) * len(INDICATORS)
    n = len(indicators["cpi"])
    for (i, name), row in got.items():
        x, y = series[i][:n], indicators[name]
        r = {lag: r_of(x[lag:], y[:n - lag]) for lag in range(MAX_LAG + 1)}
        known = {lag: v for lag, v in r.items() if v is not None}
        assert row["r_same_month"] == (None if r[0] is None else pytest.approx(r[0], abs=1e-9))
        if not known:
            assert row["lag"] is None and row["r"] is None
            continue
        assert row["r"] == pytest.approx(known[row["lag"]], abs=1e-9)
        best = max(abs(v) for v in known.values())
        assert abs(row["r"]) == pytest.approx(best, abs=1e-9)
        assert row["lag"] <= min(lag for lag, v in known.items() if abs(v) > best - 1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_lag_against_the_paired_values(spark, request, which):
    root = request.getfixturevalue(which)
    series = {r["installation_id"]: r["consumption"] for r in consumption_job(spark, root).where("status = 'ok'").collect()}
    check(lagged_indicator_correlations(spark, root).collect(), series,
          indicator_window(latest_revisions(tables.indicators(spark, root))))


def test_constant_ends_nulls_and_known_delays(spark):
    rng = np.random.default_rng(2)
    price = rng.integers(1, 50, 40).astype(float).tolist()
    indicators = {"gas_price": price, "unemployment_rate": price[:30] + [None] + price[31:],
                  "exchange_rate": [2.0] * 28 + price[28:], "cpi": [3.0] * 40}
    series = {1: [9.0] * 4 + [3 * v for v in price[:-4]], 2: [5.0] * 40, 3: [1.0, 2.0, 3.0] + [7.0] * 37,
              4: rng.integers(0, 9, 40).astype(float).tolist()}
    stage = spark.createDataFrame([(i, "ok", v) for i, v in series.items()] + [(5, "negative", None)],
                                  "installation_id long, status string, consumption array<double>")
    rows = lagged_correlations(stage, indicators).collect()
    check(rows, series, indicators)
    found = {(r["installation_id"], r["indicator"]): r["lag"] for r in rows}
    assert found[1, "gas_price"] == 4 and found[2, "gas_price"] is None and found[4, "cpi"] is None
