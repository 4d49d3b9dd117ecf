"""Global and per-group top-n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``row_number`` with a filter on it is planned as a window group limit: every map task
    keeps only its local top ``n`` per group before the shuffle, so a group holding a large
    share of the rows never reaches one task whole. ``order`` must end in a unique key for
    the result to be deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank_col is None:
        return ranked.drop("__rank")
    return ranked.withColumnRenamed("__rank", rank_col)
