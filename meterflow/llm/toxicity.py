"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words and word parts that tell toxic from
other examples. The examples are kept in an inverted index whose postings are
cut into blocks of examples, each with its largest weight per term; a query
adds up these maxima and scores blocks exactly, the most promising first,
until no other can hold a nearer example. The votes of the nearest examples,
weighted by cosine, are the score, and they are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import corpus_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Length of the word parts; the ends of a word count as characters.
PART = 5
#: Examples in a block of the index.
BLOCK = 64
#: Words whose terms a task remembers.
REMEMBERED = 500_000


def word_terms(word: str) -> list[str]:
    """The word itself, marked at its ends, and its parts."""
    marked = f"<{word}>"
    return [marked, *{marked[i:i + PART] for i in range(len(marked) - PART + 1)} - {marked}]


class TermCounter(dict):
    """Terms of texts, as indices into a vocabulary; words are looked up once."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = [self.vocabulary[t] for t in word_terms(word) if t in self.vocabulary]
        return found

    def of(self, text: str | None) -> dict[int, int]:
        """How often each known term occurs in the text."""
        counts: Counter = Counter()
        for terms in filter(None, map(self.__getitem__, LETTERS.findall((text or "").lower()))):
            counts.update(terms)
        return counts


def telling_terms(examples: DataFrame, most_terms: int, least_information: float) -> list[tuple[str, float]]:
    """Terms that tell toxic from other examples, with their inverse document frequency.

    The measure is the likelihood-ratio statistic of a term's presence against
    the label, over all examples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(*[column.to_pylist() for column in batch.columns]):
                seen[label].update({t for word in set(LETTERS.findall((text or "").lower())) for t in word_terms(word)})
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *[pa.array([s[t] for t in terms], pa.int64()) for s in seen]],
                                             names=["term", "clean", "toxic"])

    totals = examples.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    n = {label: float(totals[label]) for label in ("clean", "toxic")}
    everything = max(1.0, sum(n.values()))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)

    present = F.col("clean") + F.col("toxic")
    information = sum((part(F.col(label), present * n[label] / everything)
                       + part(n[label] - F.col(label), (everything - present) * n[label] / everything) for label in n), F.lit(0.0))
    counted = (examples.select("toxic", "text").mapInArrow(run, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .select("term", F.log(everything / present).alias("idf"), information.alias("information"))
               .where((F.col("information") >= least_information) & (F.col("idf") > 0)))
    return [(r["term"], r["idf"]) for r in counted.orderBy(F.desc("information"), "term").limit(most_terms).collect()]


class BlockMaxIndex:
    """Inverted index of unit vectors, in blocks, with the largest weight of each term in each block.

    A block has a row of weights for each term that occurs in it, one column per
    example, so that it is scored in one product however alike its examples are.
    """

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        self.maxima = np.zeros((terms, self.blocks))
        # Row of each term in each block; the first row is that of all terms that don't occur.
        self.rows = np.zeros((self.blocks, terms), dtype=np.int32)
        self.weights = []
        for block in range(self.blocks):
            examples = vectors[block * BLOCK:(block + 1) * BLOCK]
            present = sorted(set().union(*examples))
            self.rows[block, present] = np.arange(1, len(present) + 1)
            weights = np.zeros((len(present) + 1, len(examples)))
            for i, vector in enumerate(examples):
                weights[self.rows[block, list(vector)], i] = list(vector.values())
            self.maxima[present, block] = weights[1:].max(axis=1)
            self.weights.append(weights)

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The `k` examples with the largest cosine above 0, ties to the earlier one, and their cosines."""
        terms = np.fromiter(query, dtype=np.int64, count=len(query))
        weights = np.fromiter(query.values(), dtype=np.float64, count=len(query))
        bounds = weights @ self.maxima[terms]
        ids, scores, found, enough = [], [], 0, 0.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or bounds[block] < enough - 1e-9:
                break
            cosines = weights @ self.weights[block][self.rows[block, terms]]
            hits = np.flatnonzero(cosines > max(0.0, enough - 1e-9))
            if not len(hits):
                continue
            ids.append(hits + block * BLOCK)
            scores.append(cosines[hits])
            found += len(hits)
            if found >= k:
                ids, scores = [np.concatenate(ids)], [np.concatenate(scores)]
                if found > k:
                    # Products of equal vectors may differ in the last digits.
                    order = np.lexsort((ids[0], -scores[0].round(12)))[:k]
                    ids, scores, found = [ids[0][order]], [scores[0][order]], k
                enough = scores[0].min()
        if not ids:
            return np.empty(0, np.int64), np.empty(0)
        ids, scores = np.concatenate(ids), np.concatenate(scores)
        order = np.lexsort((ids, -scores.round(12)))
        return ids[order], scores[order]


class ToxicityModel:
    """Labelled examples as an index, with the terms that their vectors are made of."""

    def __init__(self, terms: list[tuple[str, float]], examples: list[tuple[int, int, dict[int, int]]], k: int):
        self.vocabulary = {term: i for i, (term, _) in enumerate(terms)}
        self.idf = [idf for _, idf in terms]
        self.k = k
        # Examples with the same leading term lie together, so that few blocks matter to a query.
        vectors = sorted(((self.vector(counts), i, label) for i, label, counts in examples if counts),
                         key=lambda x: (max(x[0], key=lambda t: (x[0][t], t)), x[1]))
        self.ids = np.array([i for _, i, _ in vectors], dtype=np.int64)
        self.labels = np.array([label for *_, label in vectors], dtype=np.float64)
        self.index = BlockMaxIndex([v for v, *_ in vectors], len(terms))
        without = [label for _, label, counts in examples if not counts]
        self.base = (sum(without) + 0.1) / (len(without) + 1)

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        """TF-IDF weights of unit length."""
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def score(self, counts: dict[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
        """Score, and the examples it rests on with their cosines."""
        if not counts:
            return self.base, np.empty(0, np.int64), np.empty(0)
        near, cosines = self.index.nearest(self.vector(counts), self.k)
        # One vote of small weight for the share of toxic examples without telling terms keeps scores off 0 and 1.
        score = (cosines @ self.labels[near] + 0.1 * self.base) / (cosines.sum() + 0.1)
        return float(score), self.ids[near], cosines


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 10_000, most_terms: int = 2_000,
                 least_information: float = 24.0, k: int = 15) -> ToxicityModel:
    """A model of at most `examples` labelled documents, chosen by a hash of their id.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic`; rows
    with a null id or label are ignored. The bounds on examples and terms also
    bound what the driver collects and each task receives.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = telling_terms(sample, most_terms, least_information)
    vocabulary = {term: i for i, (term, _) in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(vocabulary)
        for batch in batches:
            counts = [counter.of(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], names=["doc_id", "toxic", "terms", "counts"])

    rows = sample.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, terms array<int>, counts array<int>").collect()
    return ToxicityModel(terms, [(r["doc_id"], r["toxic"], dict(zip(r["terms"], r["counts"]))) for r in sorted(rows)], k)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `score` (0 to 1) and `evidence`, the nearest examples with their cosines, of every row.

    A null or empty text, like any without telling terms, gets the share of
    toxic examples among those without such terms. Repeated rows score alike.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared.value.vocabulary)
        for batch in batches:
            found = [shared.value.score(counter.of(text.as_py())) for text in batch.column(1)]
            evidence = [[{"doc_id": int(i), "cosine": float(c)} for i, c in zip(ids, cosines)] for _, ids, cosines in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, *_ in found], pa.float64()),
                 pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                names=["id", "score", "evidence"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, score double, evidence array<struct<doc_id:long,cosine:double>>")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of the corpus whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def corpus_model(spark: SparkSession, root: str) -> ToxicityModel:
    """The model fitted to the labels of the corpus that aren't held out."""
    labels = corpus_table(spark, root, "labels").where(~held_out())
    return fit_toxicity(corpus_table(spark, root, "documents"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    scores = score_toxicity(corpus_table(spark, root, "documents"), corpus_model(spark, root))
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def without_toxic(df: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of `df` that score below `threshold`, unchanged."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared.value.vocabulary)
        for batch in batches:
            scores = [shared.value.score(counter.of(text.as_py()))[0] for text in batch.column(at)]
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return df.mapInArrow(run, df.schema)
