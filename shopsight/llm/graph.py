"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of the same orderable type; direction, repeats and links of a
    node with itself don't matter. Returns ``node`` and ``component``, one row per node that
    reaches a smaller one; the smallest node of a component isn't listed.

    Two steps take turns until nothing changes: every node sends its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Each step is a minimum per node and
    a join, so a node with very many links is summed in parts and its join can be split. The
    number of turns grows with the logarithm of a component's size.
    """
    a, b = links.columns
    edges = _tidy(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")))
    edges, mark = _stored(edges)
    while True:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        large = _tidy(both.join(lowest, "node").where(F.col("to") > F.col("node"))
                      .select(F.col("to").alias("node"), F.least("node", "low").alias("to")))
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges, now = _stored(_tidy(small.union(lowest)))
        if now == mark:
            return edges.withColumnRenamed("to", "component")
        mark = now


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("to")).distinct()


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = materialize(edges, "links")
    mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
    return edges, tuple(mark)
