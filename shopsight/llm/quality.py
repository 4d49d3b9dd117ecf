"""A quality score for texts: ridge regression on random Fourier features of text statistics.

Every text is reduced to some thirty statistics in one pass. Cosines of random projections of
the standardised statistics approximate a Gaussian kernel, so that a linear fit on them acts
like a kernel machine. Each task sums its rows' part of the normal equations; Spark adds the
parts, and the driver solves a system whose size doesn't depend on the data. Isotonic
regression then turns raw scores into the expected share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.labels import Calibration, held_out, training_labels
from shopsight.llm.near_copies import shingle_sets
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

FEATURES = 192
RIDGE = 1e-3

#: Byte classes whose shares are statistics; other bytes are in the class after the last.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
            b"\t\r\x0b\x0c", b".,", b"!?", b"'\"", b"-_", b"|", b"#", b"$%&*+=@^~", b"<>/\\", b"()[]{}:;",
            bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _k
STATISTICS = len(_CLASSES) + 1 + 10


def statistics(block: T.Block) -> np.ndarray:
    """One row of statistics per text; all zeros for an empty one."""
    n, kinds = block.rows, len(_CLASSES) + 1
    sizes = np.diff(block.offsets)
    row = np.repeat(np.arange(n), sizes)
    shares = np.bincount(row * kinds + _CLASS_OF[block.data], minlength=n * kinds).reshape(n, kinds)
    starts, ends, firsts = T.word_bounds(block)
    words = np.diff(firsts)
    of = np.repeat(np.arange(n), words)
    length = (ends - starts).astype(float)
    hashes = T.hash_segments(block.data, starts, ends)
    repeats = np.zeros(len(hashes))
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    last = _CLASS_OF[block.data[ends - 1]] if len(ends) else np.empty(0, int)
    per_word = lambda x: np.bincount(of, x, n) / np.maximum(words, 1)
    distinct = lambda size: np.diff(shingle_sets(block, size)[1]) / np.maximum(words, 1)
    mean = per_word(length)
    return np.column_stack([
        shares / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(words), mean,
        np.sqrt(np.maximum(per_word(length ** 2) - mean ** 2, 0)), per_word(repeats),
        per_word(length == 1), per_word((last >= 7) & (last < len(_CLASSES) - 1)), per_word(last == 1),
        distinct(1), distinct(3)])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            yield pa.record_batch(
                [batch.column("doc_id").slice(block.first, block.rows),
                 pa.array(list(statistics(block).astype(np.float32)), pa.list_(pa.float32()))],
                names=["doc_id", "x"])


class FourierFeatures:
    """Random cosines of standardised statistics, with a constant in front."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(7)
        self.mean, self.scale = mean, 1 / np.maximum(spread, 1e-6)
        self.directions = random.standard_normal((len(mean), FEATURES)) / np.sqrt(len(mean))
        self.shift = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) * self.scale, -10, 10)
        waves = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.shift)
        return np.column_stack([np.ones(len(x)), waves])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS).astype(float)


def _equations(features: FourierFeatures):
    """The lower triangle of the weighted sums of z z' and, as the last row, of y z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 1))
        for batch in batches:
            z, y, w = features(_rows(batch)), batch.column("y").to_numpy(), batch.column("weight").to_numpy()
            total[:-1] += (z * w[:, None]).T @ z
            total[-1] += (y * w) @ z
        i, j = np.tril_indices(*total.shape[:1], m=total.shape[1])
        yield pa.record_batch([i.astype(np.int32), j.astype(np.int32), total[i, j]], names=["i", "j", "part"])
    return run


def fit(measured: DataFrame) -> tuple[FourierFeatures, np.ndarray]:
    """Fit ridge scores to rows of ``x`` and ``y``; both labels weigh the same in total."""
    each = measured.select("y", F.posexplode("x").alias("k", "v"))
    moments = {r["k"]: r for r in each.groupBy("k").agg(
        F.avg("v").alias("mean"), F.coalesce(F.stddev_pop("v"), F.lit(0.0)).alias("spread")).collect()}
    mean, spread = (np.array([moments[k][c] if k in moments else 0.0 for k in range(STATISTICS)])
                    for c in ("mean", "spread"))
    features = FourierFeatures(mean, spread)
    counts = {r["y"]: r["count"] for r in measured.groupBy("y").count().collect()}
    weight = F.lit(0.0)
    for label, n in counts.items():
        weight = F.when(F.col("y") == label, 1 / (len(counts) * n)).otherwise(weight)
    sums = (measured.select("x", "y", weight.alias("weight"))
            .mapInArrow(_equations(features), "i int, j int, part double")
            .groupBy("i", "j").agg(F.sum("part").alias("part")).toPandas())
    total = np.zeros((FEATURES + 2, FEATURES + 1))
    total[sums["i"], sums["j"]] = sums["part"]
    normal = np.tril(total[:-1]) + np.tril(total[:-1], -1).T
    return features, np.linalg.solve(normal + RIDGE * np.eye(len(normal)), total[-1])


def _raw(features: FourierFeatures, beta: np.ndarray, calibration: Calibration | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = features(_rows(batch)) @ beta
            raw = raw if calibration is None else calibration(raw)
            yield pa.record_batch([*batch.columns[:-1], pa.array(raw)],
                                  names=[*batch.schema.names[:-1], "raw"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score texts for quality, learning from the ``quality`` labels of part of them.

    Reads ``doc_id`` (unique, not null) and ``text`` of ``docs``, and ``doc_id`` and
    ``quality`` (0, 1 or null) of ``labels``; other columns are ignored. Returns per document
    ``doc_id``, ``held_out`` (its label was not learnt from), ``score`` (0 to 1, higher means
    better) and ``predicted`` (1 if the score is 0.5 or more). Null texts count as empty and
    get the score of an empty text. Without usable labels every score is near 0.5. An empty
    table gives an empty result.
    """
    measured = materialize(docs.select("doc_id", "text")
                           .mapInArrow(_measure, "doc_id long, x array<float>"), "statistics")
    known = materialize(measured.join(training_labels(labels, "quality"), "doc_id").select("y", "x"), "labelled")
    features, beta = fit(known)
    calibration = Calibration(known.mapInArrow(_raw(features, beta), "y double, raw double"), -0.5, 1.5)
    return (measured.mapInArrow(_raw(features, beta, calibration), "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "labels")))
