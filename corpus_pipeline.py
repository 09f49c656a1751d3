"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it leaves,
with their own columns; the last one returns token ids.  ``folder`` holds the
parquet tables, among them ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, near_duplicates, personal_data, repetition
from tessera.session import stored
from tessera.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short or made of repeated text."""
    return repetition.keep_varied(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_first_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents until each source has its share of words."""
    return mixing.repeat_documents(docs, mixing.mix(docs, read_table(spark, folder, "labels")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.with_token_ids(docs).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
