"""Group spelling variants: rare words one edit away from a far more common word.

Two words are near when one inserted, deleted or replaced letter turns one into the other. The
difference of their letter counts then has a squared length of at most 2. These lengths come
from matrix products of letter-count vectors (Gram matrices), a block of words at a time, between
words of equal or adjacent length; the few pairs that pass are compared letter by letter.

A single edit leaves the first or the last half of a word as it was. So only words that share
such a half meet in a block: work grows with the number of similar words, not with the square of
the vocabulary. Groups of very many words are cut into parts, and each pair of parts is a group
of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.store import materialize

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: How much more often the near word must occur to be taken for the right form.
FORM_RATIO = 10
#: Words of a group that are compared in one place; more are split.
GROUP_WORDS = 4096
BLOCK_WORDS = 256
#: Letters compared at once when candidates are verified.
COMPARED_LETTERS = 1 << 21
#: One count for each of a-z; the letters beyond share the other six.
COUNTS = 32

_RUN = re.compile(rf"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_CLASS = 26 + np.arange(256) % 6
_CLASS[97:123] = np.arange(26)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts with their occurrences, as far as one batch goes."""
    for batch in batches:
        seen: Counter = Counter()
        for text in batch.column("text"):
            seen.update(_RUN.findall(text.as_py() or ""))
        # All letters fit in one byte of Latin-1, whose lower() changes A-Z only.
        words = [w.encode("latin-1").lower().decode("latin-1") for w in seen]
        yield pa.record_batch([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Words (lower-cased letter runs) long and common enough to be looked at: word, n."""
    return (texts.select("text").mapInArrow(_runs, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES))


def _grouped(words: DataFrame) -> DataFrame:
    """Each word in all groups in which it can meet a near word.

    A group is named by the shorter word's length, by which half is shared, and by that half.
    Columns: ``word``, ``n``, ``shorter``, ``half`` (0 first, 1 last), ``part`` (of a split group,
    else 0) and ``meets``, the group's name.
    """
    length = F.length("word")
    halves = []
    for shorter in (length - 1, length):
        keep = F.floor((shorter - 1) / 2).cast("int")
        for half, letters in ((0, F.substring("word", 1, keep)), (1, F.right("word", keep))):
            halves.append(F.struct(shorter.alias("shorter"), F.lit(half).alias("half"), letters.alias("letters")))
    keyed = (words.select("word", "n", F.explode(F.array(*halves)).alias("key"))
             .where(F.col("key.shorter") >= LEAST_LETTERS))
    large = materialize(
        keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > GROUP_WORDS)
        .select(F.col("key").alias("large"), F.ceil(F.col("size") / GROUP_WORDS).cast("int").alias("parts")), "large-groups")
    keyed = keyed.join(large, F.col("key") == F.col("large"), "left")
    parts = F.coalesce("parts", F.lit(1))
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    name = F.concat_ws("|", F.lpad(F.col("key.shorter").cast("string"), 9, "0"), F.col("key.half"), F.col("key.letters"),
                       F.least("part", "other"), F.greatest("part", "other"))
    return keyed.select("word", "n", F.col("key.shorter").alias("shorter"), F.col("key.half").alias("half"),
                        "part", (F.col("part") != F.col("other")).alias("split"), name.alias("meets"))


class _Letters:
    """Words as one byte per letter."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self) -> np.ndarray:
        """One row of letter counts per word."""
        row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(row * COUNTS + _CLASS[self.codes], minlength=len(self.lengths) * COUNTS).reshape(
            -1, COUNTS).astype(np.float64)

    def _equal(self, a: np.ndarray, b: np.ndarray, from_end: bool) -> np.ndarray:
        """How many letters two words share at the start or, with ``from_end``, at the end."""
        least = np.minimum(self.lengths[a], self.lengths[b])
        step = np.arange(least.max())
        place = lambda of: ((self.starts[of] + self.lengths[of] - 1)[:, None] - step if from_end
                            else self.starts[of][:, None] + step)
        last = len(self.codes) - 1
        differ = self.codes[np.clip(place(a), 0, last)] != self.codes[np.clip(place(b), 0, last)]
        differ |= step >= least[:, None]
        return np.where(differ.any(1), differ.argmax(1), least)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are one edit apart, and how many first letters each pair shares."""
        near, first = np.zeros(len(a), bool), np.zeros(len(a), np.int64)
        at = 0
        while at < len(a):
            longest = np.maximum.accumulate(self.lengths[a[at:at + COMPARED_LETTERS // LEAST_LETTERS]])
            upto = at + max(1, int(np.searchsorted(longest * np.arange(1, len(longest) + 1), COMPARED_LETTERS)))
            x, y = a[at:upto], b[at:upto]
            first[at:upto] = self._equal(x, y, False)
            kept = first[at:upto] + self._equal(x, y, True)
            near[at:upto] = np.where(self.lengths[x] == self.lengths[y], kept == self.lengths[x] - 1,
                                     kept >= np.minimum(self.lengths[x], self.lengths[y]))
            at = upto
        return near, first


def _near_in(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs within groups; ``rows`` holds whole groups, one after another."""
    words = rows["word"].combine_chunks()
    letters = _Letters(words)
    counts = letters.counts()
    square = (counts ** 2).sum(1)
    group = rows["meets"].combine_chunks().dictionary_encode().indices.to_numpy()
    group_end = np.searchsorted(group, group, "right")
    n, shorter, half, part, split = (rows[c].to_numpy() for c in ("n", "shorter", "half", "part", "split"))
    for start in range(0, len(group), BLOCK_WORDS):
        end = min(start + BLOCK_WORDS, len(group))
        reach = int(group_end[end - 1])
        apart = square[start:end, None] + square[start:reach] - 2 * (counts[start:end] @ counts[start:reach].T)
        a, b = np.nonzero((apart <= 2) & (group[start:end, None] == group[start:reach]))
        a, b = a + start, b + start
        # Each pair counts once: in the group of its shorter length, and of its own two parts.
        once = ((a < b) & (np.minimum(letters.lengths[a], letters.lengths[b]) == shorter[a])
                & (~split[a] | (part[a] != part[b])))
        a, b = a[once], b[once]
        if len(a):
            near, first = letters.one_edit(a, b)
            # Words that share both halves meet twice; the group of the first half has them.
            near &= (half[a] == 0) | (first < (shorter[a] - 1) // 2)
            a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
            yield pa.record_batch([words.take(pa.array(a)), words.take(pa.array(b)), n[b]], names=["word", "near", "near_n"])


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; a group may go on in the next batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        last = pc.index(held["meets"], held["meets"][-1]).as_py()
        if last:
            yield from _near_in(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield from _near_in(held)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word and root.

    Every round doubles how far a word has been followed. A form is ``FORM_RATIO`` times as
    common as its word, so chains are short and never closed.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("by"), F.col("root").alias("next"))
        longer = materialize(roots.join(ahead, F.col("root") == F.col("by"), "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame) -> DataFrame:
    """Find the usual form of every rare spelling in the texts.

    Reads ``text``; other columns are ignored. Words are runs of the letters A-Z, a-z and U+00C0 to
    U+00FF, with A-Z lower-cased, that have at least ``LEAST_LETTERS`` letters and occur at least
    ``LEAST_OCCURRENCES`` times in all texts. Returns per word ``word``; ``form``, the most
    common of the words one edit away (ties: the first in code-point order) if it occurs at
    least ``FORM_RATIO`` times as often, else null; ``root``, the last form reached from form to form, or
    the word itself; ``n``, its occurrences; ``n_near``, the number of words one edit away; and ``form_n``, the
    form's occurrences or null. Repeated rows count each time. Null and empty texts have no words; without
    words the result is empty.
    """
    words = materialize(word_counts(texts), "words")
    pairs = (_grouped(words).repartition("meets").sortWithinPartitions("meets")
             .mapInArrow(_near_pairs, "word string, near string, near_n long"))
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
