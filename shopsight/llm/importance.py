"""Choose the texts that resemble a target collection most, by importance resampling.

Every run of one to three words is a feature, and features are counted in hashed buckets, over
all texts and over the target's texts. A bucket's gain is the logarithm of how much more common
it is in the target. A text's weight is the sum of its features' gains; with random noise of the
right shape (Gumbel) added, taking the highest scores draws texts in proportion to their weights.

Corpora repeat many lines: menus, notices, licenses, whole copies. A line break always separates
words, so texts are cut into lines first. The features within a line are counted once for each
distinct line and multiplied by its occurrences; the few word runs that reach across a line
break are added text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: A word byte: a digit, a letter, or part of a character beyond ASCII.
WORD_BYTES = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: Words longer than this are hashed one by one, so that a single one doesn't hold up a block.
LONG_WORD = 64

_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_START = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def _feed(register: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 registers after each one has read its own byte range."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, out = starts[order], lengths[order], register[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD, "left"))
    for k in range(long):
        for byte in data[starts[k]:starts[k] + lengths[k]].tobytes():
            out[k] = _CRC[(out[k] ^ byte) & 255] ^ (out[k] >> 8)
    for k in range(int(lengths[long]) if long < len(lengths) else 0):
        upto = int(np.searchsorted(-lengths, -k, "left"))
        part = out[long:upto]
        out[long:upto] = _CRC[(part ^ data[starts[long:upto] + k]) & 255] ^ (part >> 8)
    back = np.empty_like(out)
    back[order] = out
    return back


class Words:
    """The words of a block: byte ranges, and up to which word their text reaches."""

    def __init__(self, block: T.Block):
        self.data = T.lower(block.data)
        self.starts, self.ends = T.segment_bounds(_IN_WORD[block.data], block.offsets)
        self.firsts = np.searchsorted(self.starts, block.offsets)
        self.row = np.repeat(np.arange(block.rows), np.diff(self.firsts))
        self.text_end = self.firsts[self.row + 1]

    def line_end(self) -> np.ndarray:
        """For each word, the index after the last word of its line."""
        line = np.searchsorted(np.flatnonzero(self.data == 10), self.starts)
        new = np.flatnonzero((np.diff(line) != 0) | (np.diff(self.row) != 0)) + 1
        return np.append(new, len(line))[np.searchsorted(new, np.arange(len(line)), "right")]

    def features(self, at: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For runs of one word, two and so on: their first words among ``at``, length and buckets."""
        register = np.full(len(at), _START)
        for size in range(1, LONGEST_RUN + 1):
            inside = at + size <= self.text_end[at]
            at, register = at[inside], register[inside]
            if size > 1:
                register = _CRC[(register ^ np.uint32(32)) & 255] ^ (register >> 8)
            register = _feed(register, self.data, self.starts[at + size - 1], self.ends[at + size - 1])
            yield at, size, ((register ^ _START) % BUCKETS).astype(np.int64)


def _bucket_rows(counts: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    return pa.record_batch([used, counts[used].astype(np.int64)], names=["bucket", "n"])


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features within lines, each line counted ``n`` times."""
    counts = np.zeros(BUCKETS)
    for batch in batches:
        times = batch.column("n").to_numpy()
        for block in T.blocks(batch.column("line")):
            words = Words(block)
            for at, _, bucket in words.features(np.arange(len(words.starts))):
                counts += np.bincount(bucket, times[block.first + words.row[at]], BUCKETS)
    yield _bucket_rows(counts)


def _crossing_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features that reach from one line of a text into a later one."""
    counts = np.zeros(BUCKETS)
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            words = Words(block)
            line_end = words.line_end()
            near = np.flatnonzero(np.arange(len(line_end)) + LONGEST_RUN > line_end)
            for at, size, bucket in words.features(near):
                counts += np.bincount(bucket[at + size > line_end[at]], minlength=BUCKETS)
    yield _bucket_rows(counts)


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; reads the column ``text``."""
    lines = (texts.select(F.explode(F.split("text", "\n", -1)).alias("line"))
             .where(F.col("line").rlike(WORD_BYTES)).groupBy("line").agg(F.count("*").alias("n")))
    found = (lines.mapInArrow(_line_features, "bucket long, n long")
             .union(texts.select("text").mapInArrow(_crossing_features, "bucket long, n long"))
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common a bucket is in the target, rounded down."""
    n_source, n_target = int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (n_source + BUCKETS) / ((s + 1) * (n_target + BUCKETS))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                words = Words(block)
                total, features = np.zeros(block.rows), np.zeros(block.rows, np.int64)
                for at, _, bucket in words.features(np.arange(len(words.starts))):
                    total += np.bincount(words.row[at], gains[bucket], block.rows)
                    features += np.bincount(words.row[at], minlength=block.rows)
                yield pa.record_batch(
                    [batch.column("doc_id").slice(block.first, block.rows), np.diff(words.firsts), features,
                     total.astype(np.int64)], names=["doc_id", "n_words", "n_features", "weight"])
    return run


def ranked(scored: DataFrame) -> DataFrame:
    """Add ``rank``: 1, 2, 3... by falling ``score``, ties by ``doc_id``.

    Rows are dealt to tasks by ranges of that order and sorted there; each task's ranks start
    after the rows of the tasks before it, so no task sees all rows.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "ranked")
    # The upper bits of a place are the number of its task, the lower 33 count the task's rows.
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (placed.join(F.broadcast(starts), part == F.col("part"))
            .withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("place", "part", "start"))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                      seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the texts, those like ``target`` with a higher chance.

    Reads ``doc_id`` (unique, not null) and ``text`` of ``docs`` and ``text`` of ``target``; other
    columns are ignored. Returns per document ``doc_id``, ``n_features``, ``weight``, ``score``
    (the weight with this ``seed``'s noise) and ``rank``, null for those that aren't drawn. Only texts
    of ``least_words`` or more words can be drawn; ties go to the smaller doc_id. Null and empty
    texts have no features and weigh 0. An empty target makes common features weigh less. An empty
    table gives an empty result.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weights(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "scored")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranks = ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranks.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")


def document_importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents that are most like the benchmark's passages."""
    return importance_sample(spark.read.parquet(table_path(tables_dir, "documents")),
                             spark.read.parquet(table_path(tables_dir, "benchmark")))
