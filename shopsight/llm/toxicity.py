"""A toxicity score for texts: a support vector machine with a gapped subsequence kernel.

The kernel compares words by the letter triples they share in order, where up to two other
letters may come between; each such letter lowers a triple's weight. So an insult still
matches with letters dropped or inserted, with an ending, with dots inside or with its letters
spaced out. Landmarks are the words that tell most about the label: those that a larger share of
toxic texts than of clean texts holds, in many contexts. They only span the features, which are
kernel values against them (Nyström features). As the kernel is a product of triple weights, the
fitted sum over landmarks folds into one weight per letter triple, and scoring needs no
comparison with single landmarks.

A text's score is that of its worst word, and the machine is fitted on labelled texts in the same
way: each stands for its worst word by the weights so far, and the weights are fitted anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.labels import Calibration, held_out, training_labels
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

#: Labelled texts that the machine is fitted on, at most; taken in the order of an id hash.
FIT_TEXTS = 20_000
LANDMARKS = 400
#: The most common clean words, which the machine is fitted on besides the texts.
CLEAN_WORDS = 20_000
ROUNDS = 4
GAP_WEIGHT = 0.7
#: Second and third letter of a triple, counted from its first.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
CODES = 32

#: a-z and A-Z are 1 to 26, bytes of other letters share the codes 27 to 31, the rest is dropped.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27 + np.arange(128) % 5
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SENTENCE = re.compile(r"[.!?\n]+\s*")


def letter_runs(block: T.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all letters, the word each is in, and the text each word is in.

    Single letters in a row count as one word, so spaced-out words are read as a whole.
    """
    starts, ends, firsts = T.word_bounds(block)
    codes = _CODE[block.data]
    at = np.flatnonzero(codes)
    word = np.searchsorted(starts, at, "right") - 1
    single = np.bincount(word, minlength=len(starts)) == 1
    row = np.repeat(np.arange(block.rows), np.diff(firsts))
    new = np.ones(len(starts), bool)
    new[1:] = ~(single[1:] & single[:-1] & (row[1:] == row[:-1]))
    return codes[at], (np.cumsum(new) - 1)[word], row[new]


def triples(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to leave gaps: the triples, the words they are in, and their weight."""
    for second, third in STEPS:
        if len(codes) > third:
            inside = word[third:] == word[:-third]
            triple = (codes[:-third] * CODES + codes[second:len(codes) - third + second]) * CODES + codes[third:]
            yield triple[inside], word[:-third][inside], GAP_WEIGHT ** (third - 2)


def word_scores(codes: np.ndarray, word: np.ndarray, words: int, weights: np.ndarray) -> np.ndarray:
    """The weighted sum over each word's triples, divided by the length of its triple vector."""
    score, square = np.zeros(words), np.zeros(words)
    for triple, of, weight in triples(codes, word):
        score += weight * np.bincount(of, weights[triple], words)
        square += weight ** 2 * np.bincount(of, minlength=words)
    return score / np.sqrt(np.maximum(square, 1))


def _triple_rows(codes: np.ndarray, word: np.ndarray, words: int, columns: np.ndarray) -> np.ndarray:
    """One row of scaled triple weights per word; kernel values are products of rows.

    ``columns`` gives each triple's column, or -1 for triples that don't matter.
    """
    width = columns.max() + 1
    out, square = np.zeros(words * width, np.float32), np.zeros(words)
    for triple, of, weight in triples(codes, word):
        at = columns[triple]
        np.add.at(out, (of * width + at)[at >= 0], np.float32(weight))
        square += weight ** 2 * np.bincount(of, minlength=words)
    return out.reshape(words, width) / np.sqrt(np.maximum(square, 1), dtype=np.float32)[:, None]


def _letter_codes(words: list[str]) -> list[np.ndarray]:
    coded = (_CODE[np.frombuffer(w.encode(), np.uint8)] for w in words)
    return [c[c > 0] for c in coded]


def _triple_matrix(words: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return _triple_rows(np.concatenate(words), word, len(words), columns)


def _features(words: list[np.ndarray], columns: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Nyström features of words, given by their letters' codes."""
    parts = [(_triple_matrix(words[at:at + 500], columns) @ fold).astype(np.float32) for at in range(0, len(words), 500)]
    return np.concatenate(parts) if parts else np.empty((0, fold.shape[1]), np.float32)


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, the number of toxic and clean texts with it and the words that precede it.

    The preceding words are kept as a set of 64 hash values, one set per label, so that the
    sets of all tasks can be joined up by ``bit_or``.
    """
    seen: dict[str, list[int]] = {}
    for batch in batches:
        for text, y in zip(batch.column("text"), batch.column("y").to_pylist()):
            toxic, pairs = int(y > 0.5), set()
            for sentence in _SENTENCE.split((text.as_py() or "").lower()):
                words = _WORD.findall(sentence)
                pairs.update(zip(words, ["", *words]))
            for word, before in pairs:
                counts = seen.setdefault(word, [0, 0, 0, 0])
                counts[toxic] += 1
                counts[2 + toxic] |= 1 << crc32(before.encode()) % 63
    words = list(seen)
    for at in range(0, len(words), 50_000):
        part = words[at:at + 50_000]
        counts = np.array([seen[w] for w in part], np.int64)
        yield pa.record_batch([pa.array(part, pa.string()), *counts.T],
                              names=["word", "clean", "toxic", "clean_before", "toxic_before"])


def _solve(parts: list[tuple[np.ndarray, float, np.ndarray]], beta: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps from ``beta``.

    Each part has features, their common label (1 or -1) and weights. Sums are taken over a
    few thousand rows at a time, so that no copy of all features is made.
    """
    for _ in range(20):
        hess, right = ridge * np.eye(len(beta)), np.zeros(len(beta))
        for features, y, weight in parts:
            for at in range(0, len(features), 4096):
                x = np.column_stack([features[at:at + 4096], np.ones(len(features[at:at + 4096]))])
                on = y * (x @ beta) < 1
                weighted = x[on] * weight[at:at + 4096][on, None]
                hess += weighted.T @ x[on]
                right += y * weighted.sum(0)
        new = np.linalg.solve(hess, right)
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


def _landmarks(words: DataFrame, toxic: int, clean: int) -> tuple[list[str], np.ndarray]:
    """The words whose presence tells most about the label, by their rates in toxic and clean texts.

    A word's share of toxic texts, smoothed towards that of all texts, is compared with the
    latter (relative entropy). Each different context counts as one observation, so the other
    words of a toxic text that was copied often tell little.
    """
    usual = toxic / (toxic + clean)
    share = (F.col("toxic") + usual) / (F.col("toxic") + F.col("clean") + 1)
    told = F.col("contexts") * (share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual)))
    letters = F.length(F.regexp_replace("word", r"[\x00-\x40\x5B-\x60\x7B-\x7F]", ""))
    rows = (words.where((share > usual) & (letters >= 3))
            .orderBy(F.desc(told), "word").select("word", told.alias("told")).limit(LANDMARKS).collect())
    return [r["word"] for r in rows], np.array([r["told"] for r in rows])


def fit(docs: DataFrame, known: DataFrame) -> tuple[np.ndarray, float]:
    """One weight per letter triple and a constant, from labelled texts.

    The labelled texts are a hashed sample of at most ``FIT_TEXTS``; their labels are sent to
    where the texts lie. Only landmarks, the most common clean words and the different worst
    words of the texts, with their numbers of texts, reach the driver.
    """
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "y"), "labelled")
    toxic, clean = texts.agg(F.count_if(F.col("y") > 0.5), F.count_if(F.col("y") <= 0.5)).first()
    if not toxic or not clean:
        return np.zeros(CODES ** 3), -1.0
    words = materialize(
        texts.mapInArrow(_sentence_words, "word string, clean long, toxic long, clean_before long, toxic_before long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                             F.bit_count(F.bit_or("toxic_before")).alias("contexts")), "words")
    marked, told = _landmarks(words, toxic, clean)
    if not marked:
        return np.zeros(CODES ** 3), -1.0
    full = _triple_matrix(_letter_codes(marked), np.arange(CODES ** 3))
    used = np.flatnonzero(full.any(0))
    columns = np.full(CODES ** 3, -1)
    columns[used] = np.arange(len(used))
    landmarks = full[:, used]
    del full
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    keep = values > 1e-3
    fold = landmarks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    common = words.where("clean > 0").orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS).collect()
    common = sorted({r["word"] for r in common} - set(marked))
    # Clean texts hold clean words only, so these and all worst words of clean texts stay as examples.
    below = [(_features(_letter_codes(common), columns, fold), -1.0, np.full(len(common), 1 / max(len(common), 1)))]
    above = (landmarks @ fold, 1.0, told / told.sum())
    weights, beta = np.zeros(CODES ** 3), np.zeros(fold.shape[1] + 1)
    for step in range(ROUNDS + 1):
        beta = _solve([above, *below], beta)
        weights[used] = fold @ beta[:-1]
        if step < ROUNDS:
            worst = (texts.mapInArrow(_worst_letters(weights), "toxic boolean, letters binary")
                     .groupBy("toxic", "letters").agg(F.count("*").alias("n")).toArrow())
            bad, n = worst["toxic"].to_numpy(), worst["n"].to_numpy()
            x = _features([np.frombuffer(w, np.uint8).astype(np.int64) for w in worst["letters"].to_pylist()], columns, fold)
            above = x[bad], 1.0, n[bad] / toxic
            below.append((x[~bad], -1.0, n[~bad] / clean))
    return weights, float(beta[-1])


def _worst_letters(weights: np.ndarray):
    """For each text with letters its label and the codes of its worst word's letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("y").to_numpy() > 0.5
            for block in T.blocks(batch.column("text")):
                codes, word, row = letter_runs(block)
                order = np.lexsort((word_scores(codes, word, len(row), weights), row))
                worst = order[np.append(row[1:] != row[:-1], True)] if len(row) else order
                first, last = np.searchsorted(word, worst), np.searchsorted(word, worst, "right")
                letters = [codes[a:b].astype(np.uint8).tobytes() for a, b in zip(first, last)]
                yield pa.record_batch([pa.array(toxic[block.first:block.last][row[worst]]), pa.array(letters, pa.binary())],
                                      names=["toxic", "letters"])
    return run


def worst_words(block: T.Block, weights: np.ndarray, constant: float) -> np.ndarray:
    """For each text the highest score of its words; the constant alone if it has none."""
    codes, word, row = letter_runs(block)
    score = word_scores(codes, word, len(row), weights) + constant
    out = np.full(block.rows, constant)
    np.maximum.at(out, row, score)
    return out


def _worst(weights: np.ndarray, constant: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id").slice(block.first, block.rows),
                                       pa.array(worst_words(block, weights, constant))], names=["doc_id", "raw"])
    return run


def _calibrated(calibration: Calibration):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(calibration(batch.column("raw").to_numpy()))],
                                  names=["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score texts for toxicity, learning from the ``toxic`` labels of part of them.

    Reads ``doc_id`` (unique, not null) and ``text`` of ``docs``, and ``doc_id`` and ``toxic``
    (0, 1 or null) of ``labels``; other columns are ignored. Returns per document ``doc_id``,
    ``held_out`` (its label was not learnt from), ``score`` (0 to 1, higher means toxic) and
    ``predicted`` (1 if the score is 0.7 or more). Null texts count as empty; a text without
    letters scores like one without insults. Without labelled toxic texts every score is low.
    An empty table gives an empty result.
    """
    known = training_labels(labels, "toxic")
    weights, constant = fit(docs, known)
    raw = materialize(docs.select("doc_id", "text").mapInArrow(
        _worst(weights, constant), "doc_id long, raw double"), "toxicity")
    calibration = Calibration(raw.join(known, "doc_id"), -2.0, 2.0)
    return (raw.mapInArrow(_calibrated(calibration), "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(spark.read.parquet(table_path(tables_dir, "documents")),
                           spark.read.parquet(table_path(tables_dir, "labels")))
