"""DataFrame helpers shared by the stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of `df` where `condition` is true, tested on the computed columns.

    A plain `where` on a derived column is pushed below the projection that
    derives it, with the whole derivation copied into the predicate, so an
    expensive column (a fold over a series, a correlation) would be computed
    twice or more per row. Emitting each kept row from a generator (zero or
    one element per input row) evaluates the condition once, on values
    already computed, and later filters stay above it.
    """
    fields = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(fields))))
