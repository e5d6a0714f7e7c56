"""The text operators applied to whole tables, each ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Tokenizer definitions are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language_id,
    lm_scoring,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    token_store,
    vector_codes,
    warc,
)
from feedline.sources.storage import fresh_dir, read_table

#: What ``exact_duplicates`` returns, as SQL over the same table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file in ``folder`` (default: TOKENIZER_DIR)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def fold(folds: int, number: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, dealt by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == number


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which document of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text, learnt from six sevenths of the documents."""
    return lm_scoring.score_texts(read_table(spark, tables_dir, "documents"), fold(7, 2))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2 and 1 in turn, takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).drop("place")


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and each text's verdict."""
    return quality_rules.judge_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learnt from two thirds of the documents."""
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"), fold(3, 1)).drop("spans")


def text_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_texts(read_table(spark, tables_dir, "documents"), shards=8)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts' token ids as searchable files and describe what is read back from them."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), path)
    return token_store.read_tokens(spark, path)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a text is good, learnt from three quarters of the labels."""
    return quality_classifier.score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), fold(4, 2))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded."""
    return bpe.digest_tokens(read_table(spark, tables_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages as WARC files, equal ones once, and describe the records read back."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"), fresh_dir(spark, "archives"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they could run."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of eight bytes for all embeddings, with the error that each makes."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
