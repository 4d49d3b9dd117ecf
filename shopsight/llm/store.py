"""Intermediate tables in the cluster's shared folder, and joins with a set of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.session import fresh_dir

#: Ids (8 bytes each) that are still sent whole to every executor: 8 MB.
BROADCAST_IDS = 1_000_000


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    This cuts the lineage and keeps the rows readable when executors are lost.
    """
    path = fresh_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among (or, with ``keep`` off, not among) ``ids``.

    ``ids`` has the one column ``column`` and should be stored, as it is counted first: up to
    ``BROADCAST_IDS`` ids go to the rows; beyond that, both sides are shuffled.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, "left_semi" if keep else "left_anti")
