"""From raw documents to the tokens of a training mix.

Low-quality texts go first, then exact and near copies; the rest is mixed by source
weights and encoded. Every stage takes ``(spark, docs, tables_dir)`` and works on all
that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.llm import bpe, exact_dedup, mixing, near_dedup, quality_classifier
from feedline.llm.queries import tokenizer_definition
from feedline.sources.storage import fresh_dir, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose predicted quality is 0."""
    return quality_classifier.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the mix: a document appears as often as the mix uses it."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every drawn document, and the text they stand for."""
    return bpe.encode_texts(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    work = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
