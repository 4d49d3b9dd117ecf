"""Mix texts of several sources to target weights, by blocks of words.

The words of each source form one long row, cut into blocks of fixed length. A source's slots
in the mix are filled with its blocks in the order of a pseudorandom permutation, which starts
over when all blocks are used; the last slot takes just the words that are still due. A slot's
number is the number of the source's words in the mix before it. Every slot is sent to an output
shard drawn by hash, so that the counts of the sources in a shard are a multinomial draw while
each source's total stays exact.

All of it is DataFrame operations. No source is ever in one task: where rows of a source are
numbered, they are split by hash into about as many parts as each part has rows, and every
part starts where the one before it ends.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096


def running_sum(rows: DataFrame, group: str, key: str, value: Column, parts: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows, ordered by hashes of ``key``."""
    hashed = F.xxhash64(F.col(group), F.col(key), F.lit("order"))
    rows = rows.withColumn("value", value).withColumn("hash", hashed).withColumn("part", F.pmod("hash", F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").agg(F.sum("value").alias("total")).select(
        group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, "part").orderBy("hash", key).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, "part"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum("value").over(within), F.lit(0)))
            .drop("value", "hash", "part", "start"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source, one row per source.

    Sources in code point order, null last, weigh 5, 2, 1, 5, and so on. They share ``share``
    times all words by weight, but none gets more than ``most`` times its own; what is over is
    shared among the others by weight. The sources that reach their limit are those with the
    smallest limit per weight, so running sums in that order settle all of them at once. The
    windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS) + 1)
    limit = most * F.col("source_size")
    tight = Window.orderBy((F.col("limit") / F.col("weight")), "source_id")
    before, everything = tight.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = (sources.select("source", "source_size", place.alias("source_id"), weight.alias("weight"), limit.alias("limit"))
              .withColumn("level", left / weights).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight")))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # the first that isn't full has the highest
    return ranked.select("source", "source_id", "source_size",
                         F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which texts make up the mix.

    Reads ``doc_id`` (unique, not null), ``text`` and ``source``; other columns are ignored.
    Returns two tables. The first has per document ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (words of its source, and those to take from it). The second has a row for
    each run of words that the mix takes: ``shard``, ``slot``, ``source_id``, ``doc_id``,
    ``round`` (how often the source's blocks were used up before), ``first`` and ``last`` (word
    numbers, from 0, ``last`` exclusive). Null and empty texts have no words and are never
    taken. An empty table gives empty tables. Reruns give the same mix.
    """
    sizes = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size")), "sizes")
    targets = materialize(source_targets(sizes, share, most), "targets")
    match = sizes["source"].eqNullSafe(targets["source"])
    known = sizes.join(targets, match).select("doc_id", "size", "source_id", "source_size", "target")
    parts = isqrt(sizes.count()) + 1
    placed = materialize(running_sum(known.where("size > 0"), "source_id", "doc_id", F.col("size"), parts), "placed")

    start, end = F.col("before"), F.col("before") + F.col("size")
    first, last = F.floor(start / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)
    pieces = placed.select("doc_id", "source_id", "source_size", "target", "before", "size",
                           F.explode(F.sequence(first, last)).alias("block"))
    at = F.col("block") * BLOCK_WORDS
    blocks = pieces.where(at >= start).select("source_id", "source_size", "target", "block")
    length = F.least(F.lit(BLOCK_WORDS), F.col("source_size") - at)
    whole = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    rounds = F.explode(F.sequence(F.lit(0).cast("long"), whole)).alias("round")
    taken = F.when(F.col("round") < whole, length).otherwise(F.least(rest - F.col("before"), length))
    slots = (running_sum(blocks, "source_id", "block", length, parts)
             .select("*", rounds).withColumn("taken", taken).where("taken > 0")
             .select("source_id", "block", "round", "taken",
                     (F.col("round") * F.col("source_size") + F.col("before")).alias("slot")))
    shards = int(targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0] / BLOCK_WORDS / SHARD_BLOCKS) + 1
    slots = slots.withColumn("shard", F.pmod(F.xxhash64("source_id", "slot", F.lit("shard")), F.lit(shards)))
    runs = (pieces.drop("source_size", "target").join(slots, ["source_id", "block"])
            .select("shard", "slot", "source_id", "doc_id", "round",
                    F.greatest(at - start, F.lit(0)).alias("first"),
                    F.least(at + F.col("taken") - start, F.col("size")).alias("last")).where("first < last"))
    return known.drop("source_id"), runs


def mixed_texts(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``.

    A document appears once for each round in which the mix takes words of it, with these
    words in their order; a document taken whole keeps its text unchanged. ``n_chars``, if
    there is such a column, is the new text's length.

    Rows are arranged by output shard, and within a shard by hash: each partition holds the texts
    of a range of shards with the sources well mixed. A text goes to the shard of its first words.
    """
    sizes, runs = mixture(docs, share, most)
    place = F.struct("shard", F.xxhash64("source_id", "slot", F.lit("place")).alias("place"))
    taken = runs.groupBy("doc_id", "round").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"),
                                                F.min_by(place, "first").alias("at"),
                                                F.sum(F.col("last") - F.col("first")).alias("taken"))
    taken = materialize(taken.join(sizes.select("doc_id", "size"), "doc_id")
                        .select("doc_id", F.struct("at", "runs", (F.col("taken") == F.col("size")).alias("whole")).alias("mix")), "taken")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    chosen = F.flatten(F.transform("mix.runs", lambda r: F.slice(words, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int"))))
    text = F.when(F.col("mix.whole"), F.col("text")).otherwise(F.array_join(chosen, ""))
    arranged = docs.join(taken, "doc_id").repartitionByRange("mix.at").sortWithinPartitions("mix.at")
    mixed = arranged.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each."""
    sizes, runs = mixture(spark.read.parquet(table_path(tables_dir, "documents")))
    taken = runs.groupBy("doc_id").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return (sizes.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
