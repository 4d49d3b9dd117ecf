"""Byte-level BPE: texts to token ids and back, merged in padded numpy matrices.

A text is split by the tokenizer's pattern. Each different piece of a task is encoded once, in
matrices of pieces of similar length, one row per piece: every round finds each row's pair of
lowest rank in a hashed pair table, merges its leftmost occurrence and closes the gap. Very
long pieces, for which that takes time by the square of their length, go through a heap.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from shopsight.llm import text as T
from shopsight.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
#: White space as Unicode defines it; without the separators 0x1C-0x1F that Python adds.
_S = r"\t-\r \x85\xa0  -     　"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
#: Bytes of a piece beyond which a heap finds its pairs.
LONG_PIECE = 512
#: Matrix cells worked on at once, and different pieces that a task remembers.
CELLS = 1 << 18
REMEMBERED = 400_000
_NONE = np.int32(2**31 - 1)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content. A path with a scheme is read by Spark, others by this process."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return "\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect()).encode()


class Vocabulary:
    """Tokens by id, and a hash table from pairs of ids to the id of their merge."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
        size = max(self.ids.values()) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ids[t[:k]], self.ids[t[k:]], i) for t, i in self.ids.items() for k in range(1, len(t))
                 if t[:k] in self.ids and t[k:] in self.ids]
        left, right, merged = np.array(pairs, np.int64).T
        self.mask = (1 << int(np.ceil(np.log2(4 * len(merged))))) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.merges = np.full(self.mask + 1, _NONE, np.int32)
        key = left << 32 | right
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] < 0
            first = np.zeros(len(key), bool)
            first[np.unique(np.where(free, slot, -1), return_index=True)[1]] = True
            put = free & first
            self.keys[slot[put]], self.merges[slot[put]] = key[put], merged[put]
            key, merged, slot = key[~put], merged[~put], (slot[~put] + 1) & self.mask

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key * -7046029254386353131) >> 20) & self.mask

    def merge_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or a number above all ids."""
        key = left.astype(np.int64) << 32 | right
        slot = self._slot(key)
        out = np.where(self.keys[slot] == key, self.merges[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] >= 0) & (left >= 0) & (right >= 0))
        key, slot = key[open_] if key.ndim == 1 else key.ravel()[open_], slot.ravel()[open_]
        flat = out.reshape(-1)
        while len(open_):
            slot = (slot + 1) & self.mask
            found = self.keys[slot] == key
            flat[open_[found]] = self.merges[slot[found]]
            on = ~found & (self.keys[slot] >= 0)
            open_, key, slot = open_[on], key[on], slot[on]
        return out

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece. A piece that is a token itself is that token."""
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(pieces)
        buckets = defaultdict(list)
        for k, piece in enumerate(pieces):
            if piece in self.ids:
                out[k] = np.array([self.ids[piece]], np.int32)
            elif len(piece) > LONG_PIECE:
                out[k] = self._merge_long(piece)
            else:
                buckets[(len(piece) + 3) // 4].append(k)
        for width, rows in buckets.items():
            step = max(1, CELLS // (4 * width))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                for k, ids in zip(part, self._merge_rows([pieces[k] for k in part], 4 * width)):
                    out[k] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[data], -1)
        done = [None] * len(pieces)
        row = np.arange(len(pieces))
        ranks = self.merge_ids(ids[:, :-1], ids[:, 1:])
        while len(row):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            open_ = best < _NONE
            for k in np.flatnonzero(~open_):
                done[row[k]] = ids[k, :lengths[row[k]]].astype(np.int32)
            row, ids, ranks, at, best = row[open_], ids[open_], ranks[open_], at[open_], best[open_]
            if not len(row):
                break
            lengths[row] -= 1
            here = np.arange(len(row))
            take = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids = np.take_along_axis(ids, take, 1)
            ids[here, at] = best
            ids = np.concatenate([ids, np.full((len(row), 1), -1, ids.dtype)], 1)
            ranks = np.concatenate([np.take_along_axis(ranks, np.minimum(take, width - 2), 1)[:, :width - 1]], 1)
            ranks[:, -1] = _NONE
            ranks[here, at] = self.merge_ids(ids[here, at], ids[here, at + 1])
            inner = at > 0
            ranks[here[inner], at[inner] - 1] = self.merge_ids(ids[here[inner], at[inner] - 1], ids[here[inner], at[inner]])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one piece, with a heap of pairs and links to the next open place."""
        n = len(piece)
        parts = [piece[k:k + 1] for k in range(n)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank = lambda k: self.ids.get(parts[k] + parts[after[k]]) if after[k] < n else None
        heap = [(r, k) for k in range(n - 1) if (r := rank(k)) is not None]
        heapify(heap)
        while heap:
            r, k = heappop(heap)
            if not parts[k] or rank(k) != r:
                continue
            gone = after[k]
            parts[k], parts[gone], after[k] = parts[k] + parts[gone], b"", after[gone]
            if after[k] < n:
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and (r := rank(at)) is not None:
                    heappush(heap, (r, at))
        return np.array([self.ids[p] for p in parts if p], np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids in a row."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[np.arange(len(shift)) + shift]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


class Encoder:
    """Encodes texts, remembering the ids of pieces already met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.code: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start."""
        if len(self.code) > REMEMBERED:
            self._forget()
        known, code = len(self.code), self.code
        pieces = [np.fromiter(map(code.__getitem__, self.find(t)), np.int64) for t in texts]
        if len(code) > known:
            new = [p.encode() for p in list(code)[known:]]
            made = self.vocabulary.encode_pieces(new)
            self.ids = np.concatenate([self.ids, *made])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(m) for m in made])])
        piece = np.concatenate(pieces) if pieces else np.empty(0, np.int64)
        sizes = self.starts[piece + 1] - self.starts[piece]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[piece] - ends[:-1], sizes) + np.arange(ends[-1])
        texts_end = np.cumsum([0] + [len(p) for p in pieces])
        return self.ids[at], ends[texts_end]


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(ranks.value))
        for batch in batches:
            texts = batch.column("text")
            for block in T.blocks(texts, 8 * T.BLOCK_BYTES):
                ids, starts = encoder([t or "" for t in texts.slice(block.first, block.rows).to_pylist()])
                part = batch.slice(block.first, block.rows)
                yield pa.record_batch(
                    [*part.columns[:-1], pa.ListArray.from_arrays(starts.astype(np.int32), ids)],
                    names=[*part.schema.names[:-1], "token_ids"])
    return run


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, in place of ``text``.

    The other columns stay. ``rank_path`` is a file of base64 tokens and ranks; it is sent to
    every executor once. Null and empty texts have no ids. Special tokens are ordinary text.
    """
    keep = [c for c in docs.columns if c not in ("text", "token_ids")]
    rows = docs.select(*keep, "text")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_path))
    schema = rows.drop("text").schema.add("token_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(_encode(ranks), schema)


def _digests(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        names = np.array([str(i) for i in range(len(vocabulary.tokens))], object)
        for batch in batches:
            ids = [v.values.to_numpy() for v in batch.column("token_ids")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(" ".join(names[i]).encode()).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(vocabulary.decode(i)).hexdigest() for i in ids], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def token_digests(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Per row of ``doc_id`` and ``token_ids``: the number of ids, and SHA-256 digests of the
    ids (decimal, joined by spaces) and of the bytes they decode to."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, rank_path))
    return encoded.select("doc_id", "token_ids").mapInArrow(
        _digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    rank_path = rank_path or default_ranks()
    return token_digests(encode(docs, rank_path), rank_path)
