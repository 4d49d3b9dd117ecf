"""Near copies among embedding vectors: sign hashing, exact cosines, linked groups.

Equal vectors are put together first and go on as one row with a count, so a group of copies
costs no more than one vector. A vector's key in a table is the signs of its products with
random directions. Keys have as many bits as it takes for buckets to stay small however many
vectors there are, and there are as many tables as it takes to find a pair at the threshold
with a chance of 99.99% (at a cosine of 0.93: 67 tables of 16 bits, 130 of 21).
Vectors of one bucket are compared in blocks, by matrix arithmetic inside tasks:
what leaves a task is, for each vector, its number of links and one link to its group, never
the pairs. Buckets too large for one task are split into blocks, and every pair of blocks is
a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.graph import connected_components
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

#: The chance to miss a pair whose cosine is just the threshold.
MISSED = 1e-4
#: Vectors of a bucket that one piece of work compares with as many others.
BLOCK_ROWS = 1000


def key_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Tables, and bits of a key, for so many different vectors."""
    bits = max(12, int(vectors).bit_length())
    agree = (1 - np.arccos(threshold) / np.pi) ** bits
    return int(np.ceil(np.log(MISSED) / np.log1p(-agree))), bits


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1, in double precision; very large and small ones keep their direction."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_keys(unit: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One key per vector and table."""
    directions = np.random.default_rng(93).standard_normal((unit.shape[1], tables * bits))
    signs = (unit @ directions > 0).reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits))


def _keys(tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                same = np.flatnonzero(widths == width)
                for at in range(0, len(same), 1000):
                    part = batch.take(pa.array(same[at:at + 1000]))
                    unit = unit_vectors(part.column("embedding").flatten().to_numpy().reshape(-1, width))
                    yield pa.record_batch(
                        [part.column("vec_id"), part.column("label"), part.column("width"), part.column("copies"),
                         pa.array(list(unit), pa.list_(pa.float64())),
                         pa.array(list(sign_keys(unit, tables, bits)), pa.list_(pa.int64()))],
                        names=["vec_id", "label", "width", "copies", "unit", "keys"])
    return run


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node that each can reach."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new[new]]
        if np.array_equal(new, low):
            return low
        low = new


def _links(threshold: float):
    def compare(rows: pa.Table) -> pa.RecordBatch:
        """Rows of whole cells, in the order of cells."""
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        cell, table, side = (rows[c].to_numpy() for c in ("cell", "table", "block"))
        units, keys = rows["unit"].to_numpy(), np.stack(rows["keys"].to_numpy())
        low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
        links, pairs = np.zeros(len(ids), np.int64), []
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        for s, e in zip(starts, np.append(starts[1:], len(ids))):
            unit = np.stack(units[s:e])  # vectors of one cell have one length
            near = np.triu(unit @ unit.T >= threshold - 1e-9, 1)
            if low[s] != high[s]:
                near &= side[s:e, None] != side[s:e]
            a, b = np.nonzero(near)
            if len(a):
                exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[exact] + s, b[exact] + s
                here = (keys[a] == keys[b]).argmax(1) == table[s]  # other tables leave the pair to this one
                a, b = a[here], b[here]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                pairs.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, int),) * 2
        root = roots(len(ids), a, b)
        linked = links > 0
        return pa.record_batch([ids[linked], links[linked], ids[root[linked]]],
                               names=["vec_id", "n_links", "other_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            last = rows["cell"].to_numpy()
            cut = int(np.searchsorted(last, last[-1])) if len(last) else 0
            if cut:
                yield compare(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield compare(rest)
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Reads ``vec_id`` (unique, not null), ``embedding`` and ``label``; other columns are
    ignored. Vectors without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, are linked with nothing; nor are vectors of different lengths
    linked with each other. Returns per vector ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id
    reachable over links) and ``kept`` (it is that vector). An empty table gives an empty
    result.
    """
    embedding = F.col("embedding")
    usable = (vectors.select("vec_id", embedding.cast("array<double>").alias("embedding"),
                             F.col("label").cast("string").alias("label"))
              .where(F.col("label").isNotNull() & F.exists(embedding, lambda x: x != 0)
                     & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    different = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "different")
    members = usable.join(different, ["label", "embedding"]).select("vec_id", "first_id", "copies")
    keyed = materialize(
        different.select(F.col("first_id").alias("vec_id"), "label", F.size("embedding").alias("width"), "copies", "embedding")
        .mapInArrow(_keys(*key_shape(different.count(), threshold)),
                    "vec_id long, label string, width int, copies long, unit array<double>, keys array<long>"), "keys")
    placed = (keyed.select("vec_id", "label", "width", F.posexplode("keys").alias("table", "key"))
              .select("vec_id", "table", F.xxhash64("label", "width", "table", "key").alias("bucket")))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    cells = (placed.join(sizes, "bucket")
             .select("vec_id", "table", "bucket", blocks.alias("blocks"),
                     F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
             .select("vec_id", "table", "block", F.least("block", "with").alias("low"),
                     F.greatest("block", "with").alias("high"), "bucket")
             .withColumn("cell", F.xxhash64("bucket", "low", "high")))
    found = materialize(
        cells.join(keyed.select("vec_id", "copies", "unit", "keys"), "vec_id")
        .select("cell", "table", "block", "low", "high", "vec_id", "copies", "unit", "keys")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_links(threshold), "vec_id long, n_links long, other_id long"), "links")
    groups = connected_components(found.select("vec_id", "other_id")).withColumnRenamed("node", "first_id")
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    linked = members.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
