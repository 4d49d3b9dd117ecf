"""Log-probabilities of texts under a hashed maximum-entropy language model.

A token is a word or the end of a text. The model first predicts a token's class from hashed
features of the tokens before it (n-grams and skips) by a softmax, then the token within its
class. The most frequent words and the end are classes of their own; other words fall into
classes by their last letters, so words never seen have a class too. Within a class, a word's
share of the class's training tokens is its maximum-entropy estimate.

Word counts cover all training texts. The most frequent words' counts, ``HEAD_WORDS`` at most,
are sent to all tasks; the rest are joined to the texts' rare words by shuffling. Class weights
are learnt in two rounds of gradient steps: tasks take steps over their own texts from shared
weights, and the average of their changes becomes the next shared weights. The first round
uses a tenth of the training texts, the second one the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

HEAD_WORDS = 400_000
OWN_CLASSES = 24
ENDING_CLASSES = 24
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: Context rows of the weight matrix: pairs of classes before, pairs one token back, hashed words.
PAIRS = (CLASSES + 1) ** 2
HASHED = 1 << 13
CONTEXTS = 2 * PAIRS + HASHED
BATCH_TOKENS = 1 << 13
STEP = 0.3
SMOOTH = 0.1
END = np.uint64(0x5851F42D4C957F2D)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for a fixed tenth of the documents, which the model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0


@dataclass
class Tokens:
    """Tokens of a block: hashes, classes by ending, and where each row's tokens start."""

    hashes: np.ndarray
    endings: np.ndarray
    firsts: np.ndarray


def tokens(block: T.Block) -> Tokens:
    starts, ends, firsts = T.word_bounds(block)
    words = np.diff(firsts)
    at = np.arange(len(starts)) + np.repeat(np.arange(block.rows), words)
    hashes = np.full(len(starts) + block.rows, END)
    hashes[at] = T.hash_segments(block.data, starts, ends)
    endings = np.zeros(len(hashes), np.uint8)
    tails = T.hash_segments(block.data, np.maximum(ends - 2, starts), ends)
    endings[at] = tails % np.uint64(ENDING_CLASSES)
    return Tokens(hashes, endings, firsts + np.arange(block.rows + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of different tokens, summed up over about a million tokens at a time."""
    held: list[tuple] = []

    def summed() -> tuple:
        hashes, counts, endings = (np.concatenate(x) for x in zip(*held))
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        return unique, np.bincount(inverse, counts).astype(np.int64), endings[first]

    def out() -> pa.RecordBatch:
        hashes, counts, endings = summed()
        return pa.record_batch([hashes.view(np.int64), endings.astype(np.int32), counts],
                               names=["word", "ending", "n"])

    for batch in batches:
        for block in T.blocks(batch.column("text"), 8 * T.BLOCK_BYTES):
            t = tokens(block)
            held.append((t.hashes, np.ones(len(t.hashes), np.int64), t.endings))
            held[:] = [summed()]
            if len(held[0][0]) > 1_000_000:
                yield out()
                held.clear()
    if held:
        yield out()


@dataclass
class Words:
    """What tasks know about words: the frequent ones' counts, the own classes, class sizes."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_log: np.ndarray

    def classes(self, t: Tokens) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.own, t.hashes), len(self.own) - 1)
        return np.where(self.own[place] == t.hashes, place, OWN_CLASSES + t.endings.astype(np.int64))


def _contexts(t: Tokens, classes: np.ndarray) -> np.ndarray:
    """Three context rows per token; places before a text's start have a class of their own."""
    n = len(classes)
    place = np.arange(n) - np.repeat(t.firsts[:-1], np.diff(t.firsts))

    def back(values: np.ndarray, k: int, none: int) -> np.ndarray:
        out = np.full(n, none, values.dtype)
        out[k:] = np.where(place[k:] >= k, values[:-k] if n > k else values[:0], values.dtype.type(none))
        return out

    one, two, three = (back(classes, k, CLASSES) for k in (1, 2, 3))
    word = back(t.hashes, 1, 0) % np.uint64(HASHED)
    return np.stack([one * (CLASSES + 1) + two, PAIRS + two * (CLASSES + 1) + three,
                     2 * PAIRS + word.astype(np.int64)])


def _logits(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    out = weights[contexts[0]]
    for row in contexts[1:]:
        out += weights[row]
    return out


def _train(words, shared):
    """Adaptive gradient steps over a task's texts; gives the change of each touched row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        weights, squares, used = start.copy(), np.full(CONTEXTS, 1e-3, np.float32), np.zeros(CONTEXTS, np.float32)
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                t = tokens(block)
                classes = words.value.classes(t)
                contexts = _contexts(t, classes)
                for at in range(0, len(classes), BATCH_TOKENS):
                    _step(weights, squares, used, contexts[:, at:at + BATCH_TOKENS], classes[at:at + BATCH_TOKENS])
        rows = np.flatnonzero(used)
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            change = (weights[part] - start[part]) * used[part, None]
            yield pa.record_batch([part.astype(np.int32), used[part].astype(np.float64),
                                   pa.array(list(change), pa.list_(pa.float32()))], names=["row", "used", "change"])
    return run


def _step(weights: np.ndarray, squares: np.ndarray, used: np.ndarray, contexts: np.ndarray,
          classes: np.ndarray) -> None:
    error = _logits(weights, contexts)
    error -= error.max(1, keepdims=True)
    np.exp(error, out=error)
    error /= -error.sum(1, keepdims=True)
    error[np.arange(len(classes)), classes] += 1
    for row in contexts:
        order = np.argsort(row, kind="stable")
        ordered = row[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        touched, n = ordered[first], np.diff(np.append(first, len(row)))
        change = np.add.reduceat(error[order], first)
        squares[touched] += (change ** 2).sum(1)
        used[touched] += n
        weights[touched] += STEP * change / np.sqrt(squares[touched, None])


def _summed_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    change, used = np.zeros((CONTEXTS, CLASSES), np.float32), np.zeros(CONTEXTS)
    for batch in batches:
        rows = batch.column("row").to_numpy()
        np.add.at(change, rows, batch.column("change").flatten().to_numpy().reshape(-1, CLASSES))
        np.add.at(used, rows, batch.column("used").to_numpy())
    rows = np.flatnonzero(used)
    if len(rows):
        yield pa.record_batch([rows.astype(np.int32), used[rows], pa.array(list(change[rows]), pa.list_(pa.float32()))],
                              names=["row", "used", "change"])


def _score(words, shared):
    """Per text a row of sums, and a row for each of its different words that isn't frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = words.value, shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in T.blocks(batch.column("text")):
                t = tokens(block)
                n, row = block.rows, np.repeat(np.arange(block.rows), np.diff(t.firsts))
                classes = known.classes(t)
                contexts = _contexts(t, classes)
                log_class = np.empty(len(classes))
                for at in range(0, len(classes), BATCH_TOKENS):
                    part = classes[at:at + BATCH_TOKENS]
                    logits = _logits(weights, contexts[:, at:at + BATCH_TOKENS])
                    logits -= logits.max(1, keepdims=True)
                    hit = logits[np.arange(len(part)), part]
                    log_class[at:at + BATCH_TOKENS] = hit - np.log(np.exp(logits).sum(1))
                log_class = log_class / np.log(10) - known.class_log[classes]
                unique, inverse = np.unique(t.hashes, return_inverse=True)
                place = np.minimum(np.searchsorted(known.hashes, unique), len(known.hashes) - 1)
                count = np.where(known.hashes[place] == unique, known.counts[place], 0)[inverse]
                log_count = np.where(count > 0, np.log10(count + SMOOTH), 0.0)
                total = lambda x: np.bincount(row, x, n)
                rare, times = np.unique(np.stack([row[count == 0].astype(np.uint64), t.hashes[count == 0]]),
                                        axis=1, return_counts=True) if (count == 0).any() else (np.empty((2, 0), np.uint64), np.empty(0, np.int64))
                own = ids[block.first:block.last]
                none = np.zeros(len(times))
                yield pa.record_batch(
                    [np.concatenate([own, own[rare[0].astype(np.int64)]]),
                     pa.array(np.concatenate([np.zeros(n, np.int64), rare[1].view(np.int64)]),
                              mask=np.arange(n + len(times)) < n),
                     np.concatenate([np.diff(t.firsts), times]).astype(np.int64),
                     np.concatenate([total(count > 0), none]).astype(np.int64),
                     np.concatenate([total(log_count), none]),
                     np.concatenate([total(log_class + np.where(classes < OWN_CLASSES, 0, log_count)), none])],
                    names=["doc_id", "word", "n", "known", "log_count", "log_model"])
    return run


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words with all of a similar count, ``HEAD_WORDS`` at most.

    Counts from 10,000 on are told apart by their power of two.
    """
    level = F.when(F.col("n") < 10_000, F.col("n")).otherwise(10_000 + F.floor(F.log2("n")))
    least, total = 10_100, 0
    steps = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()
    for step in sorted(steps, reverse=True):
        total += step["words"]
        if total > HEAD_WORDS:
            break
        least = step["level"]
    return counts.where(level >= least)


def _known_words(counts: DataFrame, n_all: int) -> Words:
    head = _frequent(counts).select("word", "n").toArrow()
    hashes, n = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    own = counts.where(F.col("word") != int(END.view(np.int64))).orderBy(F.desc("n"), "word").limit(OWN_CLASSES - 1).collect()
    sizes = np.zeros((ENDING_CLASSES, 2))
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[r["ending"]] = r["n"], r["words"]
    end = n[np.searchsorted(hashes, END)] if END in hashes else 0
    for ending, count in [(0, end), *((r["ending"], r["n"]) for r in own)]:
        sizes[ending] -= count, 1
    size = np.maximum(sizes[:, 0], 0) + SMOOTH * (np.maximum(sizes[:, 1], 0) + 1)
    own_hashes = np.sort(np.array([END] + [np.int64(r["word"]).view(np.uint64) for r in own], np.uint64))
    if not len(hashes):
        hashes, n = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    return Words(hashes, n, own_hashes, np.concatenate([np.zeros(OWN_CLASSES), np.log10(size)]))


def language_scores(docs: DataFrame) -> DataFrame:
    """Score every text by the model learnt from nine tenths of them.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are ignored. A-Z count as
    a-z; null texts count as empty and hold just the end. Returns per document ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens`` (all
    tokens of the training texts), ``base_score`` (log10 probability when every token is drawn
    by its smoothed frequency) and ``score`` (by the model). An empty table gives an empty
    result; a table without training texts makes every token unknown.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text")
    train = texts.where(~held_out())
    counts = materialize(
        train.select("text").mapInArrow(_count, "word long, ending int, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "counts")
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = context.broadcast(_known_words(counts, n_all))
    weights = np.zeros((CONTEXTS, CLASSES), np.float32)
    first = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    for part in (first, ~first):
        changes = (train.where(part).select("text")
                   .mapInArrow(_train(words, context.broadcast(weights)), "row int, used double, change array<float>")
                   .repartition("row").mapInArrow(_summed_changes, "row int, used double, change array<float>").toArrow())
        weights = weights.copy()
        if len(changes):
            change = changes["change"].combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
            weights[changes["row"].to_numpy()] += change / changes["used"].to_numpy().astype(np.float32)[:, None]
    scored = materialize(texts.mapInArrow(
        _score(words, context.broadcast(weights)),
        "doc_id long, word long, n long, known long, log_count double, log_model double"), "scores")
    rare = scored.where("word IS NOT NULL").select("doc_id", "word", "n").join(
        counts.select("word", F.col("n").alias("count")), "word", "left")
    log_count = F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTH)
    rare = rare.select("doc_id", F.lit(0).cast("long").alias("n"), F.when(F.col("count") > 0, F.col("n")).otherwise(0).alias("known"),
                       log_count.alias("log_count"), log_count.alias("log_model"))
    base = float(np.log10(n_all + SMOOTH * (n_words + 1)))
    return (scored.where("word IS NULL").drop("word").unionByName(rare).groupBy("doc_id")
            .agg(*(F.sum(c).alias(c) for c in ("n", "known", "log_count", "log_model")))
            .select("doc_id", held_out().alias("held_out"), F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                    F.lit(n_all).cast("long").alias("train_tokens"),
                    (F.col("log_count") - F.col("n") * base).alias("base_score"), F.col("log_model").alias("score")))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of all documents."""
    return language_scores(spark.read.parquet(table_path(tables_dir, "documents")))
