"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table read
back from Parquet, and returns documents with the same columns; the last returns
the pieces of documents with their places in sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.exact_dedup import drop_exact_duplicates
from airgrid.llm.near_dedup import drop_near_duplicates
from airgrid.llm.packing import pack
from airgrid.llm.personal_data import redact
from airgrid.llm.quality import drop_low_quality, folder_voters
from airgrid.llm.tables import stage
from airgrid.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled documents of `sf_dir` vote for."""
    return drop_low_quality(docs, folder_voters(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
