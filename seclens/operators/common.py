"""Small reusable table patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``keys`` (null keys form one group): the row with the
    greatest ``order`` tuple.

    Written as a ``max_by`` aggregation rather than a window so the choice is made
    partially on each partition before the shuffle; a hot key then sends one
    candidate per partition instead of all of its rows. ``order`` must end with a
    unique column so the choice is deterministic.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col("_best")[c].alias(c) for c in cols])


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k; numbering the at most
    ``k`` survivors is then trivial.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_within(df: DataFrame, group: str, k: int, order: list[Column]) -> DataFrame:
    """At most ``k`` rows per ``group`` by ``order``, numbered in ``rank``.

    ``row_number() <= k`` is planned with a partial group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
