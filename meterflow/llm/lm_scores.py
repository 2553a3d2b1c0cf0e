"""Language-model scores of documents by stupid backoff over the corpus's own n-gram counts.

Documents are packed into blocks. Every block sends its distinct n-grams with
their counts to tables partitioned by hash, where the counts of all blocks add
up, gets the totals back, and sums up the scores of each document. An n-gram
travels once per block however often it occurs, so common ones aren't hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace, blocks_for, corpus_table
from meterflow.llm.words import ngrams, word_hashes

#: Words in a block (a longer text is a block by itself), and distinct n-grams in a partition of the count tables.
WORDS_PER_BLOCK, GRAMS_PER_TABLE = 1 << 20, 1 << 21
#: Factor for every word of context given up.
BACKOFF = 0.4


def squeezed(values: np.ndarray) -> bytes:
    """The numbers in few bytes: their first bytes, then their second ones and so on, compressed."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unsqueezed(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that `squeezed` made `data` of."""
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def packed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents: their ids and lengths, and their words as places in the block's list of word hashes, common ones first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = 0, 0
        ids: list = []
        texts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            vocabulary, words, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty(len(order), dtype=np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            row = {"block": TaskContext.get().partitionId() << 32 | number, "ids": ids, "lengths": [len(t) for t in texts],
                   "words": squeezed(place[words]), "vocabulary": vocabulary[order].tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("words", pa.binary()), ("vocabulary", pa.binary())]))

        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(word_hashes(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_PER_BLOCK:
                    yield block()
                    ids, texts, number, size = [], [], number + 1, 0
        if ids:
            yield block()

    return df.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "block long, ids array<long>, lengths array<long>, words binary, vocabulary binary")


class Block:
    """The words of a block's documents, and the n-grams that end at each."""

    def __init__(self, lengths: list[int], words: bytes, vocabulary: bytes, order: int):
        self.lengths = np.array(lengths, dtype=np.int64)
        self.doc = np.repeat(np.arange(len(lengths)), self.lengths)
        hashes = np.frombuffer(vocabulary, np.uint64)[unsqueezed(words, np.uint32)]
        within = np.arange(len(hashes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        # For each n, the places where an n-gram of one document ends, and the n-grams.
        self.ends = [np.flatnonzero(within >= n - 1) for n in range(1, order + 1)]
        self.grams = [ngrams(hashes, n)[ends - n + 1] for n, ends in enumerate(self.ends, 1)]
        self.keys, self.inverse, self.counts = np.unique(np.concatenate(self.grams), return_inverse=True, return_counts=True)

    def others(self, totals: np.ndarray) -> list[np.ndarray]:
        """For each n, how often other documents have the n-gram ending at each place; 0 where there is none."""
        doc = np.concatenate([self.doc[ends] for ends in self.ends])
        pairs, inverse, own = np.unique(self.inverse * max(1, len(self.lengths)) + doc, return_inverse=True, return_counts=True)
        left = totals[self.inverse] - own[inverse]
        out, start = [], 0
        for ends in self.ends:
            found = np.zeros(len(self.doc))
            found[ends] = left[start:start + len(ends)]
            out.append(found)
            start += len(ends)
        return out

    def scores(self, totals: np.ndarray, corpus_words: int) -> np.ndarray:
        """Sum of the natural logs of the words' scores, per document."""
        counts = self.others(totals)
        everything = np.maximum(corpus_words - self.lengths[self.doc], 1)
        # A word that no other document has counts as half an occurrence.
        score = np.maximum(counts[0], 0.5) / everything
        for n in range(1, len(counts)):
            history = np.concatenate([[0.0], counts[n - 1][:-1]])
            backoff = np.ones(len(score))
            backoff[self.ends[n]] = BACKOFF
            score = np.where(counts[n] > 0, counts[n] / np.maximum(history, 1), backoff * score)
        return np.bincount(self.doc, weights=np.log(score), minlength=len(self.lengths)).astype(np.float64)


def score_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """`id`, `n_words`, `log_score` and `perplexity` of every row of `df`.

    A word's score is the share of its occurrences after the `order - 1` words
    before it, counted over all other documents; without any, it is 0.4 times
    the score with one word less of context, as far as the text has any. Texts without words have a log score
    of 0 and no perplexity. Repeated rows are documents of their own. Null ids
    stay null, other columns are ignored, and an empty table gives no rows.
    """
    with Workspace(df.sparkSession, "lm-scores") as work:
        blocks = work.table(packed(df, id_col, text_col), "blocks")
        corpus_words = blocks.agg(F.coalesce(F.sum(F.expr("aggregate(lengths, 0L, (sum, n) -> sum + n)")), F.lit(0))).first()[0]
        tables = blocks_for(corpus_words * order, GRAMS_PER_TABLE)
        bounds = np.array([i * (1 << 64) // tables for i in range(tables)], dtype=np.uint64)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row["lengths"], row["words"], row["vocabulary"], order)
                    # The n-grams are in order, so the steps between them are smaller numbers.
                    starts = [*np.searchsorted(block.keys, bounds), len(block.keys)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(range(tables), pa.int32()), pa.array([row["block"]] * tables, pa.int64()),
                        pa.array([squeezed(np.diff(block.keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, starts[1:])], pa.binary()),
                        pa.array([squeezed(block.counts[a:b].astype(np.uint32)) for a, b in zip(starts, starts[1:])], pa.binary())],
                        names=["table", "block", "grams", "counts"])

        def add_up(rows: pa.Table) -> pa.Table:
            grams = [np.cumsum(unsqueezed(g, np.uint64), dtype=np.uint64) for g in rows.column("grams").to_pylist()]
            counts = np.concatenate([unsqueezed(c, np.uint32) for c in rows.column("counts").to_pylist()])
            _, inverse = np.unique(np.concatenate(grams), return_inverse=True)
            totals = np.bincount(inverse, weights=counts).astype(np.int64)[inverse] if len(inverse) else inverse
            ends = np.cumsum([0, *map(len, grams)])
            return pa.table({"table": rows.column("table"), "block": rows.column("block"),
                             "totals": pa.array([squeezed(totals[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())})

        def score(block: pa.Table, totals: pa.Table) -> pa.Table:
            row = block.to_pylist()[0]
            counts = np.concatenate([unsqueezed(t, np.int64) for t in totals.sort_by("table").column("totals").to_pylist()])
            found = Block(row["lengths"], row["words"], row["vocabulary"], order).scores(counts, corpus_words)
            return pa.table({"id": pa.array(row["ids"], pa.int64()), "n_words": pa.array(row["lengths"], pa.int64()), "log_score": found})

        sent = blocks.select("block", "lengths", "words", "vocabulary").mapInArrow(send, "table int, block long, grams binary, counts binary")
        totals = sent.groupBy("table").applyInArrow(add_up, "table int, block long, totals binary")
        scores = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, "id long, n_words long, log_score double")
        return work.keep(scores.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words")))))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well every document is predicted by the rest of the corpus."""
    return score_documents(corpus_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
