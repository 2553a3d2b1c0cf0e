"""Mixing documents of several sources to target shares by systematic sampling.

Each source gets a target number of words. Its documents are put in order of
size, each is expected `target / source size` times, and these expectations
are summed up along the order, starting at one random offset per source. A
document is taken once for every integer that the running sum passes at it.
Neighbours in the order have like sizes, so the words taken miss the target by
no more than about the source's largest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace, blocks_for, corpus_table

#: Words are runs of anything but spaces and ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights dealt in turn to the sources in order of name, the null source last.
WEIGHTS = (1, 2, 3)
#: A source's target is at most this many times its own size.
MOST_REPEATS = 3
#: Documents ranked by one task.
DOCUMENTS_PER_RANGE = 20_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """`source`, `source_size` and `target` words of each source.

    All sources share the words of the whole table by weight. A source whose
    share would exceed its cap is held there and the others share what is left:
    with the sources in order of cap per weight, those before the first that can
    take its share of the rest are capped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weights[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))])
              .withColumn("cap", F.col("source_size") * float(MOST_REPEATS))
              .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
              .withColumn("capped_before", F.sum("cap").over(by_cap) - F.col("cap"))
              .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight"))
              .withColumn("per_weight", (F.sum("source_size").over(everything) - F.col("capped_before")) / F.col("weight_left")))
    # The first that can take its share; among equal caps that is the one with the largest share.
    fits = F.when(F.col("per_weight") <= F.col("cap_per_weight"), F.struct("cap_per_weight", -F.col("per_weight")))
    level = -F.min(fits).over(everything)["col2"]
    target = F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap"))
    return shares.select("source", "source_size", target.alias("target"))


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns `id`, `source`, `size` (words; 0 for a null or empty text),
    `source_size`, `target` (words wanted of the source) and `copies`. No
    document is taken more than three times. The same rows and `seed` always
    give the same mix, however they are partitioned. Rows that share id and
    source are drawn together as one document with their joint size; a null id
    or source is a value like any other. Other columns are ignored, and an
    empty table gives no rows.
    """
    spark = df.sparkSession
    with Workspace(spark, "source-mix") as work:
        sizes = work.table(
            df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                      F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
            .groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
        order = [F.col("source"), F.desc("size"), F.col("id")]
        ranges = blocks_for(sizes.count(), DOCUMENTS_PER_RANGE)
        ranged = work.table(sizes.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "ranged")
        earlier = Window.partitionBy("source").orderBy("range")
        starts = (ranged.groupBy("source", "range").agg(F.count("*").alias("rows"))
                  .select(F.col("source").alias("s"), F.col("range").alias("r"),
                          (F.sum("rows").over(earlier) - F.col("rows")).alias("start")))
        within = Window.partitionBy("source", "range").orderBy(F.desc("size"), "id")
        ranked = (ranged.withColumn("place", F.row_number().over(within) - 1)
                  .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
                  .withColumn("place", F.col("place") + F.col("start")).drop("s", "r", "start", "range"))
        targets = source_targets(sizes).withColumnRenamed("source", "s")
        # The offset has few binary digits, so that whole rates stay exact.
        offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 16)) / float(1 << 16)
        rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
        passed = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
        return work.keep(ranked.join(targets, F.col("source").eqNullSafe(F.col("s")))
                         .select("id", "source", "size", "source_size", "target",
                                 F.least(passed, F.ceil(rate)).cast("long").alias("copies")))


def mixed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 1) -> DataFrame:
    """The mix itself: every row of `df` as often as `mix_sources` takes it, with the columns of `df`."""
    copies = mix_sources(df, id_col, text_col, source_col, seed).where("copies > 0").select("id", "source", "copies")
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))
    taken = rows.join(copies, F.col("row")[id_col].eqNullSafe(F.col("id")) & F.col("row")[source_col].eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = mix_sources(corpus_table(spark, root, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
