"""Exact copies among texts, found by comparing recipes of content-defined chunks.

Each text, less its white space, is cut where a rolling hash of its last 16 bytes hits a
fixed pattern, so equal texts are cut alike wherever they lie. A text's recipe is the ordered
list of its chunks' identifiers. Recipes are a hundredth of the text's size, and only they are
grouped and joined. The chunks themselves move once, each different one at most once per
task, to verify that no two different chunks share an identifier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import text as T
from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

WINDOW = 16
#: One position in this many ends a chunk, on average.
MEAN_CHUNK = 2048
MAX_CHUNK = 8 * MEAN_CHUNK
ID_BYTES = 16

_CODE = np.random.default_rng(16).integers(0, 2**64, 256, dtype=np.uint64)
_SPACES = T.SPACE_BYTES
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))


def squeeze(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes without white space, and where each row starts in them."""
    keep = ~_IS_SPACE[block.data]
    return block.data[keep], np.concatenate([[0], np.cumsum(keep)])[block.offsets]


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks in order. They depend on a row's own bytes only."""
    rolling = _CODE[data]
    step = 1
    while step < WINDOW:
        rolling[step:] += rolling[:-step] * np.uint64(pow(3, step))
        step *= 2
    cut = (rolling >> np.uint64(32)) % np.uint64(MEAN_CHUNK) == 0
    ends = np.flatnonzero(cut) + 1
    row = np.searchsorted(offsets, ends - 1, "right") - 1
    ends = np.union1d(ends[ends - offsets[row] >= WINDOW], offsets[1:][np.diff(offsets) > 0])
    starts = np.concatenate([[0], ends[:-1]])
    extra = [np.arange(a + MAX_CHUNK, b, MAX_CHUNK)
             for a, b in zip(starts, ends) if b - a > MAX_CHUNK]
    return np.union1d(ends, np.concatenate(extra)) if extra else ends


def _chunks(block: T.Block) -> Iterator[tuple[int, bytes]]:
    """Row and bytes of every chunk."""
    data, offsets = squeeze(block)
    ends = chunk_ends(data, offsets)
    whole = data.tobytes()
    row = np.searchsorted(offsets, ends - 1, "right") - 1
    start = 0
    for r, end in zip(row.tolist(), ends.tolist()):
        yield r, whole[start:end]
        start = end


def _identifier(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:ID_BYTES]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            recipes = [[] for _ in range(block.rows)]
            digests = [hashlib.sha256() for _ in range(block.rows)]
            for row, chunk in _chunks(block):
                recipes[row].append(_identifier(chunk))
                digests[row].update(chunk)
            yield pa.record_batch(
                [batch.column("doc_id").slice(block.first, block.rows),
                 batch.column("n_code_points").slice(block.first, block.rows),
                 pa.array([b"".join(r) for r in recipes], pa.binary()),
                 pa.array([d.hexdigest() for d in digests], pa.string())],
                names=["doc_id", "n_code_points", "recipe", "text_sha256"])


def _stored_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            chunks = list({chunk for _, chunk in _chunks(block)})
            yield pa.record_batch([pa.array([_identifier(c) for c in chunks], pa.binary()),
                                   pa.array(chunks, pa.binary())], names=["id", "chunk"])


def ambiguous_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers that stand for two or more different chunks of the texts: expected to be none."""
    chunks = docs.select("text").mapInArrow(_stored_chunks, "id binary, chunk binary").distinct()
    return chunks.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group texts that are identical once spaces and the characters 0x09-0x0D are deleted.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are ignored. Null texts
    count as empty, and all empty texts are copies of each other. Of each group the text with
    the most code points stays, then the one with the smallest doc_id. Returns per document
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). An empty table gives an empty result. Raises ``ValueError`` in the practically
    impossible case that an identifier is ambiguous.
    """
    if not ambiguous_identifiers(docs).isEmpty():
        raise ValueError("two different chunks share an identifier")
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long")
                       .alias("n_code_points"), "text")
    recipes = materialize(rows.mapInArrow(
        _recipes, "doc_id long, n_code_points long, recipe binary, text_sha256 string"), "recipes")
    first = F.max(F.struct("n_code_points", -F.col("doc_id")))
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), first.alias("first"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", (-F.col("first")["col2"]).alias("keep_id"), "group_size", "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def document_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))
