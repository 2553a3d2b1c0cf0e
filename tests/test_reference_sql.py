import datetime as dt
import decimal
import importlib
import math
import os
import pkgutil

import duckdb
import pytest

import meterflow

TABLES = ("meter_docs", "meter_reads", "installations", "indicators", "medoids", "stage_control", "segment_history")


def sql_files():
    base = os.path.dirname(meterflow.__file__)
    out = []
    for folder, _, files in os.walk(base):
        for name in sorted(files):
            if name.endswith(".sql"):
                package = "meterflow." + os.path.relpath(folder, base).replace(os.sep, ".")
                out.append((name[:-4], package, os.path.join(folder, name)))
    return out


def query_function(name, package):
    pkg = importlib.import_module(package)
    for info in pkgutil.iter_modules(pkg.__path__):
        module = importlib.import_module(f"{package}.{info.name}")
        if callable(getattr(module, name, None)):
            return getattr(module, name)
    raise LookupError(name)


def norm(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name,package,path", sql_files(), ids=[f[0] for f in sql_files()])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name, package, path):
    root = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    with open(path) as fh:
        rel = con.sql(fh.read())
    expected_cols = rel.columns
    expected = rows_of(rel.fetchall())
    df = query_function(name, package)(spark, root)
    assert df.columns == expected_cols
    assert rows_of(df.collect()) == expected
