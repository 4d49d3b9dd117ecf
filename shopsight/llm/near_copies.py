"""Near copies among texts: MinHash tables with paired keys, then an exact check.

Two texts are near copies when their sets of word shingles overlap by at least ``percent``
of their union. A table that asks for four equal minimum hashes needs 4 hashes per key, so
64 tables would need 256. Here each text gets 8 short keys of two hashes from one collection
and 8 from another; every pair of a left and a right key makes a table, so 32 hashes fill 64
tables. Texts at exactly 80% overlap share a table with a chance of 99.94%.

Within a table's bucket not all pairs are compared. First each text is compared with the
bucket's smallest id, then with a member that the bucket picks by hash, and linked groups are
joined up after either step. Texts whose buckets still hold different groups may have no more in
common than a template. So they are compared by their rarest shingles: two sets that overlap
enough share one of the few that either can afford to lose. That misses no link, and texts that
share only common passages don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.graph import connected_components
from shopsight.llm.store import materialize, rows_with_ids
from shopsight.sources.tables import table_path

SHORT_KEYS = 8
HASHES_PER_KEY = 2
#: Bits that hold, for each residue of the hashes, whether a set has an odd number of them.
PARITY_BITS = 1024
#: Hashed places in which shingles are counted to tell rare from common ones.
COUNT_PLACES = 1 << 20

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64())),
                        ("parity", pa.list_(pa.int64()))])
_SIGNATURE_DDL = ("doc_id long, n_shingles long, set_a long, set_b long, left array<long>, "
                  "right array<long>, parity array<long>")
_MULTIPLIERS = np.random.default_rng(80).integers(
    0, 2**64, 2 * SHORT_KEYS * HASHES_PER_KEY, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: T.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in order, and where each row's start."""
    starts, ends, firsts = T.word_bounds(block)
    hashes, rows = T.shingles(T.hash_segments(block.data, starts, ends), firsts, words)
    for a, b in zip(rows[:-1], rows[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[rows[:-1][np.diff(rows) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[rows]


def _fixed_lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width,
                                    np.ascontiguousarray(values).reshape(-1).view(np.int64))


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                yield _sign(block, batch.column("doc_id").slice(block.first, block.rows), words)
    return run


def _sign(block: T.Block, ids: pa.Array, words: int) -> pa.RecordBatch:
    hashes, rows = shingle_sets(block, words)
    sizes = np.diff(rows)
    full = sizes > 0
    starts = rows[:-1][full]

    def per_row(reduce: np.ufunc, values: np.ndarray) -> np.ndarray:
        out = np.zeros(block.rows, np.uint64)
        if len(starts):
            out[full] = reduce.reduceat(values, starts)
        return out

    lows = np.stack([per_row(np.minimum, hashes * m) for m in _MULTIPLIERS], 1)
    short = T.mix(lows[:, ::HASHES_PER_KEY])
    for k in range(1, HASHES_PER_KEY):
        short = T.mix(short ^ T.mix(lows[:, k::HASHES_PER_KEY] + np.uint64(k)))
    bits = np.zeros((block.rows, PARITY_BITS // 8), np.uint8)
    row = np.repeat(np.arange(block.rows), sizes)
    at = (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    np.bitwise_xor.at(bits, (row, at >> 3), (1 << (at & 7)).astype(np.uint8))
    return pa.record_batch([
        ids, pa.array(sizes.astype(np.int64)),
        pa.array(per_row(np.add, hashes).view(np.int64)),
        pa.array(per_row(np.bitwise_xor, T.mix(hashes + np.uint64(1))).view(np.int64)),
        _fixed_lists(short[:, :SHORT_KEYS]), _fixed_lists(short[:, SHORT_KEYS:]),
        _fixed_lists(bits.view(np.uint64))], schema=_SIGNATURE)


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                hashes, rows = shingle_sets(block, words)
                yield pa.record_batch(
                    [batch.column("doc_id").slice(block.first, block.rows),
                     pa.ListArray.from_arrays(rows.astype(np.int32), hashes.view(np.int64))],
                    names=["doc_id", "shingles"])
    return run


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are ignored. A-Z count as
    a-z. Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (it is that document). Texts that are null or
    hold no word have no shingle and are linked with nothing; a text of fewer than ``words``
    words has its whole sequence as its one shingle. An empty table gives an empty result.
    """
    signed = materialize(docs.select("doc_id", "text")
                         .mapInArrow(_signatures(words), _SIGNATURE_DDL), "signatures")
    full = signed.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = full.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    classes = materialize(full.select("doc_id", *same).join(classes, same)
                          .select("doc_id", "class_id"), "classes")
    firsts = classes.where("doc_id = class_id").select("doc_id")
    buckets = materialize(_shared_buckets(full.join(firsts, "doc_id", "left_semi")), "buckets")
    members = materialize(buckets.select("doc_id").distinct(), "members")
    sets = materialize(rows_with_ids(docs.select("doc_id", "text"), members, "doc_id")
                       .mapInArrow(_sets(words), "doc_id long, shingles array<long>"), "sets")
    signed_members = materialize(full.join(members, "doc_id", "left_semi"), "members")

    groups = members.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    links = []
    for leader in (F.min("doc_id"), F.min_by("doc_id", F.xxhash64("bucket", "doc_id")), None):
        open_buckets = _grouped(buckets, groups)
        pairs = (_pairs_with(open_buckets, leader) if leader is not None
                 else _pairs_across(open_buckets.select("doc_id", "component").distinct(), signed_members, sets, percent))
        links.append(materialize(_confirmed(_possible(pairs, signed_members, percent), sets, percent), "links"))
        if leader is not None and not links[-1].isEmpty():
            groups = materialize(_hooked(groups, links[-1]), "groups")
    between = materialize(_between(groups, reduce(DataFrame.union, links)), "between")
    if not between.isEmpty():
        groups = _renamed(groups, connected_components(between))
    groups = groups.select(F.col("node").alias("class_id"), "component")
    return (signed.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
            .join(groups, "class_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _between(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The links as pairs of different groups: ``low`` and ``high``, each pair once."""
    x = groups.select(F.col("node").alias("a"), F.col("component").alias("x"))
    y = groups.select(F.col("node").alias("b"), F.col("component").alias("y"))
    return (links.join(x, "a").join(y, "b").where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")).distinct())


def _renamed(groups: DataFrame, names: DataFrame) -> DataFrame:
    """Groups under their new names (``node`` to ``component``), as far as they have one."""
    names = names.select(F.col("node").alias("old"), F.col("component").alias("new"))
    return groups.join(names, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component"))


def _hooked(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Join each group to the smallest one that it is linked to, and that one's in turn.

    That joins up nearly all that is linked to leaders; the rest is left to the last step.
    """
    names = _between(groups, links).groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return _renamed(groups, _renamed(names, names))


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """Bucket and document of every bucket with two or more documents.

    Each document has 64 rows here, so they are shuffled only once. No bucket takes more than one of a
    document's rows, so even a group that all documents belong to is spread over 64 buckets.
    """
    keyed = (signed.select("doc_id", "right", F.posexplode("left").alias("i", "a"))
             .select("doc_id", "i", "a", F.posexplode("right").alias("j", "b"))
             .select("doc_id", F.xxhash64("i", "a", "j", "b").alias("bucket")))
    order = Window.partitionBy("bucket").orderBy("doc_id")
    return (keyed.withColumn("other", F.coalesce(F.lag("doc_id").over(order), F.lead("doc_id").over(order)))
            .where("other IS NOT NULL").select("bucket", "doc_id"))


def _grouped(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold documents of different groups."""
    rows = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    mixed = (rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return materialize(rows.join(mixed, "bucket", "left_semi"), "open")


def _pairs_with(rows: DataFrame, leader: Column) -> DataFrame:
    """Each document with its buckets' leaders, where these belong to other groups."""
    leaders = rows.groupBy("bucket").agg(leader.alias("doc_id"))
    leaders = leaders.join(rows, ["bucket", "doc_id"]).select(
        "bucket", F.col("doc_id").alias("b"), F.col("component").alias("other"))
    return (rows.join(leaders, "bucket").where(F.col("component") != F.col("other"))
            .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
            .distinct())


def _may_overlap(x: str, y: str, percent: int) -> Column:
    """False only where the overlap of two sets is surely below ``percent``.

    With n elements in both sets together and d in just one of them, the overlap reaches the
    share p when d <= n * (1 - p) / (1 + p). Every differing parity bit needs an element that
    just one of the sets has, so d is at least the number of these bits.
    """
    differ = sum((F.bit_count(F.col(f"{x}.parity")[k].bitwiseXOR(F.col(f"{y}.parity")[k]))
                  for k in range(PARITY_BITS // 64)), F.lit(0))
    n_x, n_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return ((100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y))
            & ((100 + percent) * differ <= (100 - percent) * (n_x + n_y)))


def _possible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    side = F.struct("n_shingles", "parity")
    x = signed.select(F.col("doc_id").alias("a"), side.alias("x"))
    y = signed.select(F.col("doc_id").alias("b"), side.alias("y"))
    return pairs.join(x, "a").join(y, "b").where(_may_overlap("x", "y", percent)).select("a", "b")


def _rare_shingles(places: np.ndarray, percent: int):
    """Of each set the rarest shingles, so many that the others are fewer than a link must share.

    ``places`` gives the number of shingles by hashed place. Ties are put in the order of the
    hashes, so all sets follow one order. ``left`` is the number of shingles from this one on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("shingles")
            sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
            values = sets.flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, places[values % COUNT_PLACES], row))
            place = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[row]
            rare = place < (sizes - (percent * sizes + 99) // 100 + 1)[row]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row[rare])), values[order[rare]], sizes[row[rare]],
                                   (sizes[row] - place)[rare]], names=["doc_id", "shingle", "size", "left"])
    return run


def _pairs_across(groups: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups whose sets share one of their rarest shingles.

    ``groups`` has the documents to compare and their ``component``. Groups are paired before
    their members are, so members of one group never meet. Groups of one document are
    compared by their parity bits at once. Of two groups the smaller one's members come first, and
    each meets only those members of the other that its parity bits allow.
    """
    alone = groups.groupBy("component").agg(F.count("*").alias("n")).where("n = 1").select("component", F.lit(True).alias("alone"))
    bits = signed.select("doc_id", F.struct("n_shingles", "parity").alias("bits"))
    groups = materialize(groups.join(alone, "component", "left").join(bits, "doc_id"), "compared")
    sets = rows_with_ids(sets, groups.select("doc_id"), "doc_id")
    place = F.pmod("shingle", F.lit(COUNT_PLACES))
    found = (sets.select(F.explode("shingles").alias("shingle")).groupBy(place.alias("place"))
             .agg(F.count("*").alias("n")).toArrow())
    places = np.zeros(COUNT_PLACES, np.int64)
    places[found["place"].to_numpy()] = found["n"].to_numpy()
    rare = materialize(sets.mapInArrow(_rare_shingles(places, percent), "doc_id long, shingle long, size long, left long")
                       .join(groups, "doc_id"), "rare")
    columns = ["shingle", "component", "size", "left", "members", "bits"]
    held = (rare.where("alone IS NULL").groupBy("shingle", "component")
            .agg(F.min("size").alias("size"), F.max("left").alias("left"), F.count("*").alias("members"))
            .withColumn("bits", F.lit(None).cast(rare.schema["bits"].dataType)).select(columns)
            .union(rare.where("alone").withColumn("members", F.lit(1).cast("bigint")).select(columns)))
    side = lambda rows, k: rows.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in rows.columns if c != "shingle"))
    # At the first rare shingle that two sets share, they can't share more than what is left of either.
    enough = lambda x, y: ((100 + percent) * F.least(f"left_{x}", f"left_{y}") >= percent * (F.col(f"size_{x}") + F.col(f"size_{y}")))
    alike = F.when(F.col("bits_v").isNotNull() & F.col("bits_w").isNotNull(), _may_overlap("bits_v", "bits_w", percent)).otherwise(True)
    small = F.col("members_v") <= F.col("members_w")
    met = (side(held, "v").join(side(held, "w"), "shingle")
           .where((F.col("component_v") < F.col("component_w")) & enough("v", "w") & alike)
           .select("shingle", F.when(small, F.col("component_v")).otherwise(F.col("component_w")).alias("component_x"),
                   F.when(small, F.col("component_w")).otherwise(F.col("component_v")).alias("component_y")))
    rare = rare.drop("alone")
    return (met.join(side(rare, "x"), ["shingle", "component_x"]).join(side(rare, "y"), ["shingle", "component_y"])
            .where(enough("x", "y") & _may_overlap("bits_x", "bits_y", percent))
            .select(F.least("doc_id_x", "doc_id_y").alias("a"), F.greatest("doc_id_x", "doc_id_y").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` or more.

    The sets are by far the largest rows, so only those of documents in a pair are shuffled.
    """
    pairs = materialize(pairs, "pairs")
    sets = rows_with_ids(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(x, "a").join(y, "b")
            .select("a", "b", (F.size("x") + F.size("y")).alias("n"), shared.alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("n") - F.col("shared")))
            .select("a", "b"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, on sets of two-word shingles."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_copies(docs, words=2)
