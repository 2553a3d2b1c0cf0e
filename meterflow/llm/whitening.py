"""Whitening of embeddings with exact second moments from bit-sliced popcounts.

Components become integers, so that their covariance can be known exactly. For
every portion of rows, each dimension is cut into bit planes, and a plane is
packed across the rows into words. The cross-product of two dimensions is then
the sum of popcounts of ANDed planes, weighted by powers of two. Spark adds
up the portions in decimals; the driver, which sees one number per pair of
dimensions, centres them as integers and only then turns to floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace, corpus_table, finite

#: Rows whose bit planes are packed together.
PORTION = 1 << 14
#: Share of the largest variance below which a direction counts as constant.
FLAT = 1e-12


def bit_planes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed bit planes of non-negative integers (one row per dimension), and the dimension and weight of each plane.

    A plane holds one bit per column of `columns`, 64 to a word; planes without a set bit are left out.
    """
    words = -(-columns.shape[1] // 64)
    planes, owners = [], []
    for bit in range(int(columns.max(initial=0)).bit_length()):
        packed = np.packbits((columns >> bit & 1).astype(bool), axis=1)
        packed = np.pad(packed, ((0, 0), (0, 8 * words - packed.shape[1]))).view(np.uint64)
        used = np.flatnonzero(packed.any(axis=1))
        planes.append(packed[used])
        owners += [(dimension, bit) for dimension in used.tolist()]
    return np.concatenate(planes or [np.empty((0, words), np.uint64)]), np.array(owners, dtype=np.int64).reshape(-1, 2)


def scatter(columns: np.ndarray) -> np.ndarray:
    """Sums of products of every two rows of `columns`, non-negative integers of at most 24 bits."""
    planes, owners = bit_planes(columns)
    sums = np.zeros((len(columns), len(columns)), dtype=np.int64)
    for i, (dimension, bit) in enumerate(owners.tolist()):
        # Planes up to this one; the products with later planes are added when their turn comes.
        common = np.bitwise_count(planes[:i + 1] & planes[i]).sum(axis=1, dtype=np.int64) << (owners[:i + 1, 1] + bit)
        np.add.at(sums[dimension], owners[:i + 1, 0], common)
        np.add.at(sums[:, dimension], owners[:i, 0], common[:-1])
    return sums


def matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """The integer vectors of a batch, one per row."""
    return batch.column(batch.schema.get_field_index(name)).flatten().to_numpy().reshape(-1, width)


def added_up(df: DataFrame, cells, cell_type: str) -> dict[tuple[int, int], object]:
    """Sum over all rows of the matrices that `cells` gives for each Arrow batch, by row and column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = cells(batch)
            total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "part"])

    parts = df.mapInArrow(run, f"i long, j long, part {cell_type}")
    exact = F.col("part").cast("decimal(38,0)") if cell_type == "long" else F.col("part")
    return {(r["i"], r["j"]): r["total"] for r in parts.groupBy("i", "j").agg(F.sum(exact).alias("total")).collect()}


@dataclass(frozen=True)
class Whitening:
    """Centre and directions of a fit: `n` distinct vectors with sums `sums`, and per component its variance."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, in 64-bit integers if they and the sum of their squares fit, else in Python's."""
        most = max([abs(self.n * int(edge) - s) for column, s in zip(x.T, self.sums) for edge in (column.min(), column.max())],
                   default=0)
        kind = np.int64 if most <= isqrt((1 << 63) // max(1, x.shape[1])) else object
        return x.astype(kind) * self.n - np.array(self.sums, dtype=kind)

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        """Component values of unit variance; `deviations` are n times the centred vectors."""
        return (deviations.astype(np.float64) / self.n) @ (self.directions / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the rows of `vectors`, which has one column `x` of integer arrays; None without rows.

    What comes to the driver is bounded by the number of dimensions. Fails if
    the arrays differ in length.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("width")).first()
    n, width = sizes["n"], sizes["width"]
    if not n:
        return None
    if sizes["least"] != width:
        raise ValueError(f"vectors have from {sizes['least']} to {width} components; whiten equal lengths together")
    edges = vectors.agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(width)]).first()
    low = np.array(edges[:width], dtype=np.int64)
    if max(int(b) - int(a) for a, b in zip(edges[:width], edges[width:])) >= 1 << 24:
        raise ValueError("components spread over more than 24 bits; use a smaller scale")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        columns = np.ascontiguousarray((matrix(batch, "x", width) - low).T)
        products = sum(scatter(columns[:, i:i + PORTION]) for i in range(0, columns.shape[1], PORTION))
        return np.concatenate([products, columns.sum(axis=1, keepdims=True)], axis=1)

    found = added_up(vectors, moments, "long")
    sums = [int(found[i, width]) for i in range(width)]
    # n^2 times the covariance, in integers; only the quotient is rounded.
    covariance = np.array([[(n * int(found[i, j]) - sums[i] * sums[j]) / n ** 2 for j in range(width)] for i in range(width)])
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > FLAT * variances.max()]
    fit = Whitening(n, tuple(s + n * int(a) for s, a in zip(sums, low)), directions[:, order], variances[order],
                    float(np.trace(covariance)))

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        values = fit.whitened(fit.deviations(matrix(batch, "x", width)))
        return np.concatenate([values.T @ values, values.sum(axis=0)[:, None]], axis=1)

    k = len(order)
    got = added_up(vectors, spread, "double") if k else {}
    errors = [abs(got[i, j] / n - got[i, k] / n * got[j, k] / n - (i == j)) for i in range(k) for j in range(k)]
    return Whitening(fit.n, fit.sums, fit.directions, fit.variances, fit.trace, max(errors, default=0.0))


def integer_vectors(vector: Column, scale: float, shift: int) -> Column:
    """floor(scale * component) + shift of every component."""
    return F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")) + F.lit(shift))


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 16, scale: float = 64.0,
           shift: int = 1_000_000) -> DataFrame:
    """Every vector's coordinates on the main components of all vectors, each with variance 1.

    Components become integers, floor(scale * c) + shift. The fit takes every
    distinct integer vector once, so copies don't pull the centre or the axes.
    Returns a row per vector and component: `id`, `component` (from 1, by falling
    variance), `n` (vectors fitted), `deviation` (sum over the dimensions of
    (n * x - sum)^2, exact), `whitened`, `explained` (share of the variance) and
    `identity_error` (how far the whitened covariance is from the identity).

    Vectors that are null, empty or hold null or non-finite components take no
    part; a null id stays, as do repeated rows. Directions without variance have
    no component, so equal vectors alone, or an empty table, give no rows.
    Vectors of different lengths raise ValueError, and so does a deviation
    beyond 64 bits. Other columns are ignored.
    """
    vector = F.col(vector_col)
    usable = df.where((F.size(vector) > 0) & F.forall(vector, finite))
    vectors = usable.select(F.col(id_col).alias("id"), integer_vectors(vector, scale, shift).alias("x"))
    with Workspace(df.sparkSession, "whitening") as work:
        fit = fit_whitening(work.table(vectors.select("x").distinct(), "distinct"), components)
    schema = (f"id {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if fit is None or not len(fit.variances):
        return df.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        for batch in batches:
            deviations = fit.deviations(matrix(batch, "x", len(fit.sums)))
            squares = [int(s) for s in (deviations * deviations).sum(axis=1)]
            if max(squares, default=0) >= 1 << 63:
                raise ValueError("a deviation exceeds 64 bits; use a smaller scale")
            rows = np.repeat(np.arange(len(batch)), k)
            columns = [batch.column(0).take(pa.array(rows)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)),
                       np.full(len(rows), fit.n), np.repeat(np.array(squares, dtype=np.int64), k),
                       fit.whitened(deviations).ravel(), np.tile(fit.variances / fit.trace, len(batch)),
                       np.full(len(rows), fit.identity_error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[part.split()[0] for part in schema.split(", ")])

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 main whitened components of every embedding."""
    return whiten(corpus_table(spark, root, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
