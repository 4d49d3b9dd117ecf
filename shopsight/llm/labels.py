"""What the text classifiers share: which labels they learn from, and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of equal width into which raw scores are counted before calibration.
SCORE_STEPS = 1000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for a fixed third of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and ``y`` (1.0 or 0.0) of the documents to learn from."""
    return (labels.where(~held_out() & F.col(column).isNotNull())
            .select("doc_id", F.col(column).cast("double").alias("y")))


class Calibration:
    """An increasing map from raw scores to the share of label 1, found by isotonic regression.

    Raw scores are counted in ``SCORE_STEPS`` steps between ``low`` and ``high`` where they
    lie, so only these sums reach the driver. Neighbouring steps whose shares fall are pooled.
    A small share of a strictly increasing function keeps the order within pooled steps.
    """

    def __init__(self, scored: DataFrame, low: float, high: float):
        self.low, self.high = low, high
        step = F.least(F.greatest(F.floor((F.col("raw") - low) / (high - low) * SCORE_STEPS),
                                  F.lit(0)), F.lit(SCORE_STEPS - 1))
        sums = (scored.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("y").alias("y"))
                .orderBy("step").collect())
        pools: list[list[float]] = []
        for row in sums:
            pools.append([row["step"] + 0.5, row["step"] + 0.5, row["n"], row["y"]])
            while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
                _, last, n, y = pools.pop()
                pools[-1][1] = last
                pools[-1][2] += n
                pools[-1][3] += y
        total = [sum(p[k] for p in pools) for k in (2, 3)]
        prior = total[1] / total[0] if pools else 0.5
        width = (high - low) / SCORE_STEPS
        self.at = np.array([low + width * x for p in pools for x in p[:2]] or [low, high])
        self.share = np.array([(p[3] + prior) / (p[2] + 1) for p in pools for _ in range(2)]
                              or [prior, prior])

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        raw = np.clip(raw, self.low, self.high)
        even = (raw - self.low) / (self.high - self.low)
        return np.clip(0.99 * np.interp(raw, self.at, self.share) + 0.01 * even, 0.0, 1.0)
