"""Intermediate tables of a run and what they leave behind."""

import time

from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace


def test_shuffle_files_go_with_each_table(spark):
    def shuffles():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    with Workspace(spark, "shuffles") as work:
        before = shuffles()
        assert work.table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
        # They are removed in the background.
        until = time.time() + 20
        while shuffles() > before and time.time() < until:
            time.sleep(0.1)
        assert shuffles() <= before
