"""Which correlations stand out when every installation is tested at once.

With many tests, some small p-values arise by chance alone. The Benjamini-
Hochberg rule ranks the p-values of one indicator and adjusts each to
min(N * p(j) / j) over the ranks j from its own to N, the share of false
findings among all tests at or below that rank. There are few indicators and
many installations, so ranks and minima are found in ranges of p-values, and
only the totals of whole ranges are carried from one range to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.frames import keep_rows
from meterflow.operators.correlation import correlation_frame, long_correlations
from meterflow.session import new_run_dir

# Share of false findings accepted among the significant correlations.
FALSE_DISCOVERY_RATE = 0.05


def adjusted_p_values(tests: DataFrame, group: str, p: str, order: str, work_dir: str) -> DataFrame:
    """`tests` with `p_adjusted`, by the Benjamini-Hochberg rule within each `group`.

    `p` must not be null; `order` tells rows of equal p apart, so that even one
    p-value shared by most rows is spread over ranges. Such rows get equal
    adjusted values whatever their order, since the last of them counts for all.
    The rows are written to `work_dir` with their range, which so stays the same
    when a lost task runs again.
    """
    path = os.path.join(work_dir, "ranges")
    (tests.repartitionByRange(group, p, order).withColumn("_range", F.spark_partition_id())
     .write.mode("overwrite").parquet(path))
    ranges = tests.sparkSession.read.parquet(path)

    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(group).orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    keys = [group, "_range"]
    sizes = ranges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("_total"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(p, order)) + F.col("_before")
    ratios = ranges.join(sizes, keys).withColumn("_ratio", F.col(p) * (F.col("_total") / rank))

    least = ratios.groupBy(*keys).agg(F.min("_ratio").alias("_least")).select(
        *keys, F.min("_least").over(later).alias("_least_later"))
    from_end = Window.partitionBy(*keys).orderBy(F.desc(p), F.desc(order))
    adjusted = F.least(F.min("_ratio").over(from_end), "_least_later", F.lit(1.0))
    return ratios.join(least, keys).select(*tests.columns, adjusted.alias("p_adjusted"))


def significant_correlations(spark: SparkSession, root: str, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Every correlation that has a p-value, with the adjusted one and whether it is significant at `rate`."""
    tests = keep_rows(long_correlations(correlation_frame(spark, root)), F.col("p").isNotNull())
    adjusted = adjusted_p_values(tests.select("installation_id", "indicator", "r", "p"), "indicator", "p", "installation_id",
                                 new_run_dir(spark, "significance"))
    return adjusted.select("installation_id", "indicator", "r", "p_adjusted",
                           (F.col("p_adjusted") <= rate).alias("significant"))
