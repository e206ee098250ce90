"""From raw documents to training sequences.

Toxic documents go, one of each group of near-duplicates stays, personal data
is masked, sources are mixed to their target weights, and what the mix takes
is packed into sequences. Every stage is written as Parquet and read again, so
a run that loses executors repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, ship_library, write_scratch
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.pii import mask_pii
from strata.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold; trained on the table ``labels``."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ship_library(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    ship_library(spark)
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    ship_library(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, tables_dir))
    return docs
