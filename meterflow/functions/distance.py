"""Nearest-medoid classification under unscaled Manhattan distance.

A medoid model is a handful of constant vectors, so each distance is written
out as plain arithmetic over feature columns: the whole classification stays
inside whole-stage code generation, with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.sources.medoids import MedoidModel


def manhattan(features: list[Column], vector: tuple[float, ...]) -> Column:
    """Sum of absolute differences between feature columns and one constant vector."""
    total = None
    for col, value in zip(features, vector):
        term = F.abs(col - F.lit(float(value)))
        total = term if total is None else total + term
    return total


def distances(features: list[Column], model: MedoidModel) -> list[Column]:
    """One distance column per medoid, in label order."""
    return [manhattan(features, vec) for vec in model.vectors]


def ranked(features: list[Column], model: MedoidModel) -> Column:
    """Medoids ordered by (distance, cluster): nearest first, ties to the lowest label."""
    pairs = [F.struct(d.alias("distance"), F.lit(label).alias("cluster"))
             for d, label in zip(distances(features, model), model.labels)]
    return F.sort_array(F.array(*pairs))


def nearest(features: list[Column], model: MedoidModel) -> Column:
    """struct(distance, cluster) of the nearest medoid, ties to the lowest label.

    Features must be validated first: a null distance would sort first.
    """
    pairs = [F.struct(d.alias("distance"), F.lit(label).alias("cluster"))
             for d, label in zip(distances(features, model), model.labels)]
    return F.least(*pairs) if len(pairs) > 1 else pairs[0]


def vector_columns(vector: Column, size: int) -> list[Column]:
    """The elements of an array column as separate columns."""
    return [F.get(vector, i) for i in range(size)]
