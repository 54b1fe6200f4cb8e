"""The corpus operators applied to stored tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``.  Vocabulary files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import byte_transducer, exact_dedup, packing, pair_bpe, personal_data, quality, repeats, secret_scan, simhash


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_groups(documents(spark, data_dir), shingle_words=4, radius=4)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokenizer = vocabulary("word_bpe_49k.json")
    return pair_bpe.digests(pair_bpe.decode(pair_bpe.encode(documents(spark, data_dir), tokenizer), tokenizer))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what stays."""
    cleaned = repeats.remove_repeats(documents(spark, data_dir), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.summary(secret_scan.secrets_report(documents(spark, data_dir)))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stands for all documents with its text."""
    return exact_dedup.copy_groups(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in 1024-id training sequences."""
    return packing.with_checksums(packing.pack(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), length=1024))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_transducer.digests(byte_transducer.encode(documents(spark, data_dir), ranks, decoded="decoded"))
