"""From raw documents to training tokens: clean, deduplicate, mix and encode.

Each stage takes a session, the documents its predecessor kept, and the folder of tables. The
stages before the last return documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm.byte_pairs import default_ranks, encode
from shopsight.llm.exact_copies import exact_copies
from shopsight.llm.mixture import mixed_texts
from shopsight.llm.near_copies import near_copies
from shopsight.llm.store import materialize, rows_with_ids
from shopsight.llm.toxicity import toxicity_scores
from shopsight.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scores = toxicity_scores(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    toxic = materialize(scores.where("predicted = 1").select("doc_id"), "toxic")
    return rows_with_ids(docs, toxic, "doc_id", keep=False)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space only."""
    copies = materialize(exact_copies(docs).where("NOT kept").select("doc_id"), "copies")
    return rows_with_ids(docs, copies, "doc_id", keep=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, on sets of five-word shingles."""
    copies = materialize(near_copies(docs).where("NOT kept").select("doc_id"), "copies")
    return rows_with_ids(docs, copies, "doc_id", keep=False)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' words in the proportions of the sources' weights."""
    return mixed_texts(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the document's other columns."""
    return encode(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
