"""The corpus operators applied to a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.llm import collocations, exact_copies, host_rules, languages, near_copies, ngram_model, packing, quality_model, repeated_passages, sampled_pieces, secret_scan, word_encoder
from coursegrid.llm.tables import documents


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere, and a digest of what does not."""
    left = repeated_passages.without_repeats(documents(spark, tables_dir))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.packed_documents(documents(spark, tables_dir))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the class of documents that share most of its word sequences."""
    return near_copies.near_copy_classes(documents(spark, tables_dir))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, two sampled segmentations, with their ids as length and checksum."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sampled_pieces.sampled_segmentations(documents(spark, tables_dir), model_file)
    ids = F.crc32(F.array_join("ids", ",").cast("binary")).alias("ids_crc32")
    return found.select("doc_id", "sample", F.size("ids").cast("long").alias("n_ids"), ids, "log_probability", "inclusion", "restored")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how likely its text is under a model of the others."""
    return ngram_model.text_scores(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the chance that it is of good quality, learned from the labels table."""
    return quality_model.quality_scores(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its likeliest language."""
    return languages.predicted_languages(documents(spark, tables_dir))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_copies.copy_groups(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its measures and whether the quality rules keep it."""
    return host_rules.quality_verdicts(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the secrets found in its text."""
    return secret_scan.secret_spans(documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every language, the phrases whose words belong together most."""
    return collocations.phrases(documents(spark, tables_dir))


def encoded_and_decoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the number of its tokens and digests of their ids and of the decoded text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    found = word_encoder.decoded_texts(word_encoder.encoded_texts(documents(spark, tables_dir), definition), definition)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
