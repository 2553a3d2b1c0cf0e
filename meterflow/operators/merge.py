"""Key-based merge and append of result tables stored as Parquet snapshots.

Parquet has no MERGE, so a merge writes a new snapshot: one full outer join
of the current table with the update batch on the key. Which side a column
comes from is decided by a match flag, not by `coalesce`, so an update that
sets a value to null does replace the stale value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RepeatedUpdateKey(ValueError):
    """An update batch holds the same key more than once."""


def check_unique(update: DataFrame, key: str) -> None:
    """Raise `RepeatedUpdateKey` when `key` repeats in `update` (one aggregate, no collect of rows)."""
    repeated = update.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise RepeatedUpdateKey(f"update repeats {key} values {[r[key] for r in repeated]}")


def merge_by_key(target: DataFrame, update: DataFrame, key: str, check: bool = True) -> DataFrame:
    """Upsert `update` into `target` by `key`.

    Keys only in the target keep their row; keys in both take the update's
    columns (even null ones) and keep the target's other columns; keys only
    in the update get nulls in the columns the update lacks. Applying the
    same update twice gives the same table.

    Target rows whose key the update does not touch pass through an
    anti-join on the update's keys; only the touched rows meet the update in
    the full outer join. When the update is small (an incremental stage)
    both joins against its keys are broadcast by adaptive execution, so the
    bulk of the target is scanned once and never shuffled.
    """
    if check:
        check_unique(update, key)
    keys = update.select(key)
    untouched = target.join(keys, key, "left_anti")
    touched = target.join(keys, key, "left_semi")
    updated = [c for c in update.columns if c != key]
    t = touched.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    u = update.select(*[F.col(c).alias(f"u_{c}") for c in update.columns], F.lit(True).alias("_in_u"))
    joined = t.join(u, F.col(f"t_{key}") == F.col(f"u_{key}"), "full")
    in_u = F.coalesce(F.col("_in_u"), F.lit(False))
    columns = []
    for c in target.columns:
        if c == key:
            columns.append(F.coalesce(F.col(f"t_{key}"), F.col(f"u_{key}")).alias(key))
        elif c in updated:
            columns.append(F.when(in_u, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            columns.append(F.col(f"t_{c}").alias(c))
    extra = [F.col(f"u_{c}").alias(c) for c in updated if c not in target.columns]
    merged = joined.select(*columns, *extra)
    passed = untouched.select(*target.columns, *[F.lit(None).cast(update.schema[c].dataType).alias(c)
                                                 for c in updated if c not in target.columns])
    return passed.unionByName(merged)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new snapshot at `path` and return the table read back from it.

    Snapshots are written to a fresh path, never over the table being read,
    so a failed write leaves the previous snapshot intact; rewriting the same
    path with the same input is idempotent.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_run(spark: SparkSession, history_path: str, rows: DataFrame, run: int) -> None:
    """Append one run's rows to a history table partitioned by run.

    Only the run's own partition is written (dynamic partition overwrite),
    so earlier runs are never touched and retrying the same run replaces its
    partition instead of duplicating it.
    """
    (rows.select(F.lit(run).cast("int").alias("run"), *rows.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(history_path))


def read_history(spark: SparkSession, history_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(history_path).select("run", *columns)
