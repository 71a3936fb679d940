"""Prepares the documents table for training: from raw texts to packed token sequences.

Each stage takes the session, the documents that are left and the folder of tables, and returns
the documents that go on, with the same columns. The last one returns the packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursegrid.llm import exact_copies, host_rules, near_copies, packing, secret_scan
from coursegrid.llm.tables import documents, stored


def passing_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that do."""
    return host_rules.passing(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.without_secrets(docs)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", passing_quality_rules),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``, storing what each one leaves."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
