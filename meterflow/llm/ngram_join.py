"""Documents linked by the Jaccard similarity of their word n-grams.

A grouped prefix join. The n-grams of a document are put in one global order,
rare ones first; two documents similar enough share an n-gram among the first
few, their prefixes. Documents with the same prefix and size form one group,
and only pairs of groups that meet in an n-gram, and whose sizes and places of
that n-gram allow enough overlap, are expanded to their members and verified
on the whole sets.

A popular n-gram can bring thousands of near copies together. They are first
compared with one typical document each; only those left in different
components are then compared among themselves. So no link between components
is missed, while the pairs inside a component needn't all be formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.storage import Workspace, corpus_table, small_side
from meterflow.llm.words import distinct, ngrams, word_hashes

#: N-grams known as frequent when ordering, at most. Any order gives the same links; a better one gives fewer candidates.
FREQUENT = 1 << 17
#: Rows of an Arrow batch of n-gram sets, which take some kilobytes each.
BATCH_ROWS = 4000
#: Bits of the filter that finds the documents to verify.
FILTER_BITS = 1 << 25


def sets_of(n: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of ids and texts to the texts' sets of n-grams.

    A row has a text's id, its number of distinct n-grams, and their sorted
    hashes (64-bit integers in bytes) with a digest of them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sets = [], [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                grams = distinct(ngrams(words, min(n, max(1, len(words)))))
                sizes.append(len(grams))
                sets.append(grams.tobytes())
                digests.append(xxhash.xxh3_128_digest(sets[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sets, pa.binary())],
                names=["id", "size", "digest", "grams"])

    return run


def repeated_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """`gram` and `n`, the number of texts with it, of the n-grams that several texts of a batch have; once for each such batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sets are made in here, as each function of a task has a Python worker of its own.
        for batch in sets_of(n)(batches):
            sets = dict(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            grams, counts = np.unique(np.frombuffer(b"".join(sets.values()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams[counts > 1]), pa.array(counts[counts > 1])], names=["gram", "n"])

    return texts.mapInArrow(run, "gram long, n long")


def frequent_ngrams(repeated: DataFrame) -> np.ndarray:
    """The n-grams most often seen in several texts of a batch, most frequent last."""
    counted = repeated.groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(FREQUENT).toPandas()
    return top["gram"].to_numpy(dtype=np.int64)[::-1]


def prefixes(texts: DataFrame, n: int, frequent: np.ndarray, percent: int) -> DataFrame:
    """For each text `id`, `size`, `digest`, `rare` (n-grams not known as frequent), `prefix` (the first n-grams in the global order) and its digest."""
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sets_of(n)(batches):
            rare, firsts, prefix_digests = [], [], []
            for raw in batch.column(3):
                grams = np.frombuffer(raw.as_buffer(), np.int64)
                place = np.zeros(len(grams), dtype=np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
                    place = np.where(values[at] == grams, by_value[at] + 1, 0)
                length = len(grams) - -(-percent * len(grams) // 100) + 1
                rare.append(int((place == 0).sum()))
                firsts.append(grams[np.argsort(place, kind="stable")[:length]])
                prefix_digests.append(xxhash.xxh3_128_digest(firsts[-1].tobytes()))
            ends = np.cumsum([0, *map(len, firsts)])
            prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*firsts, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rare, pa.int64()), prefix, pa.array(prefix_digests, pa.binary())],
                                             names=["id", "size", "digest", "rare", "prefix", "prefix_digest"])

    return texts.mapInArrow(
        run, "id long, size long, digest binary, rare long, prefix array<long>, prefix_digest binary")


def verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) of ids whose texts have sets of n-grams that are similar enough."""
    # A bitmap of bounded size tells which texts are needed, so that only they are shuffled.
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = (pairs.select(F.explode(F.array("a", "b")).alias("id"))
             .select(F.floor(place / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield batch.select([1, 2]).filter(pa.array(bitmap.value[at >> 6] >> (at & 63) & 1 == 1))

    needed = (texts.where("id IS NOT NULL AND text IS NOT NULL").select(place.alias("place"), "id", "text")
              .mapInArrow(pick, "id long, text string"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            # The sets take more room than the texts, so they are made here, once for each text of the batch.
            both = pa.concat_arrays(batch.columns[2:]).dictionary_encode()
            (made,) = sets_of(n)([pa.RecordBatch.from_arrays([both.dictionary] * 2, names=["id", "text"])])
            sets = [np.frombuffer(grams.as_buffer(), np.int64) for grams in made.column(3)]
            for i, j in both.indices.to_numpy().reshape(2, -1).T.tolist():
                x, y = sets[i], sets[j]
                union = len(distinct(np.concatenate([x, y])))
                keep.append(union > 0 and 100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(needed.withColumnsRenamed({"id": "a", "text": "x"}), "a")
            .join(needed.withColumnsRenamed({"id": "b", "text": "y"}), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def enough(size: Column, place: Column, other_size: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets can be similar if the n-gram at these places of both orders is the first they share."""
    overlap = F.least(size - place, other_size - other_place)
    return overlap * (100 + percent) >= (size + other_size) * percent


def similar_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      percent: int = 80) -> DataFrame:
    """`id`, `size` (distinct n-grams) and `component` of every row of `df`.

    Two documents are linked if the n-grams they share are at least `percent`
    of all their n-grams; `component` is the smallest id that links lead to, the
    own id included. Words are runs of anything but ASCII white space, with A-Z
    in lower case. A text of fewer than `n` words counts as one n-gram of all
    of them. Null and empty texts have size 0 and link with nothing. Rows with
    a null id are returned without a component. Rows sharing an id are one
    document, linked by any of its texts. Other columns are ignored, and an
    empty table gives no rows. `df` is read several times.
    """
    with Workspace(df.sparkSession, "ngram-join", BATCH_ROWS) as work:
        # The sets take more room than the texts, so they are made again where they are needed and never written.
        texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        frequent = frequent_ngrams(repeated_ngrams(texts, n))
        numbered = work.table(prefixes(texts, n, frequent, percent), "prefixes")
        first = numbered.where("size > 0 AND id IS NOT NULL")

        # Equal sets are one member, and members with equal prefix and size one group, each named by its smallest id.
        members = work.table(first.groupBy("digest", "size").agg(F.min("id").alias("member"), F.min("prefix_digest").alias("prefix_digest")), "members")
        groups = members.groupBy("prefix_digest", "size").agg(F.min("member").alias("group"))
        in_group = work.table(members.join(groups, ["prefix_digest", "size"]).select("member", "group", "size"), "in-group")
        heads = in_group.groupBy(F.col("group").alias("id"), "size").agg((F.count("*") > 1).alias("crowd"))
        meetings = (first.join(heads, ["id", "size"])
                    .select(F.col("id").alias("group"), F.col("size").cast("int").alias("size"), (F.col("rare") / F.col("size")).cast("float").alias("rare"),
                            "crowd", F.posexplode("prefix").alias("place", "gram")))
        # Most n-grams are in one group only, and go before anything more is shuffled. The first one of a group
        # with several members stays, as they meet there.
        several = (meetings.groupBy("gram").agg(F.count("*").alias("n"), F.max(F.expr("crowd AND place = 0")).alias("inside"))
                   .where("n > 1 OR inside").select("gram"))
        meetings = work.table(meetings.drop("crowd").join(several, "gram", "left_semi"), "meetings")
        # Who can't overlap enough even with the smallest other document of an n-gram needn't be met there.
        typical = F.min(F.struct("rare", "group", "size", "place")).alias("typical")
        popular = meetings.groupBy("gram").agg(F.min("size").alias("least"), typical)
        met = work.table(
            meetings.join(popular, "gram")
            .where((F.col("size") - F.col("place")) * (100 + percent) >= (F.col("size") + F.col("least")) * percent), "met")

        with_typical = (met.where((F.col("group") != F.col("typical.group"))
                                  & enough(F.col("size"), F.col("place"), F.col("typical.size"), F.col("typical.place"), percent))
                        .select(F.col("group").alias("a"), F.col("typical.group").alias("b")))
        with_head = in_group.where("member != group").select(F.col("member").alias("a"), F.col("group").alias("b"))
        tried = work.table(with_typical.unionByName(with_head)
                           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "tried")
        links = work.table(verified(tried, texts, n, percent), "links")
        found = connected_components(links)

        # Members of different components that meet in an n-gram are still to be compared.
        placed = (in_group.join(found, F.col("member") == F.col("node"), "left")
                  .select("member", "group", "size", F.coalesce("component", "member").alias("component")))
        open_meetings = met.select("gram", "group", "place").join(placed, "group")
        mixed = (open_meetings.groupBy("gram").agg(F.min("component").alias("c"), F.max("component").alias("d"))
                 .where("c != d").select("gram"))
        left = open_meetings.join(mixed, "gram")
        right = left.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("member", "size", "place", "component")])
        rest = (left.join(right, "gram")
                .where((F.col("member") < F.col("other_member")) & (F.col("component") != F.col("other_component"))
                       & enough(F.col("size"), F.col("place"), F.col("other_size"), F.col("other_place"), percent))
                .select(F.col("member").alias("a"), F.col("other_member").alias("b")).distinct()
                .join(tried, ["a", "b"], "left_anti"))
        more = work.table(verified(work.table(rest, "rest"), texts, n, percent), "more-links")

        found = connected_components(links.unionByName(more))
        named = (members.join(found, F.col("member") == F.col("node"), "left")
                 .select("digest", "size", F.coalesce("component", "member").alias("component")))
        return work.keep(numbered.where("size > 0 AND id IS NOT NULL").join(named, ["digest", "size"]).select("id", "size", "component")
                         .unionByName(numbered.where("size = 0 OR id IS NULL").select("id", "size", F.col("id").alias("component"))))


def first_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `df` that are the first of their group of similar documents, by id.

    Rows with a null id or without words are in no group and stay. Of rows that
    repeat the id that stays, all stay.
    """
    found = similar_documents(df, id_col, text_col, n, percent)
    others = found.where("component != id").select(F.col("id").alias("other")).distinct()
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))
    return rows.join(small_side(others), F.col("row")[id_col] == F.col("other"), "left_anti").select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word n-grams."""
    found = similar_documents(corpus_table(spark, root, "documents"), n=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
