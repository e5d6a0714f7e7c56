"""Exact duplicates of whole texts, batch against snapshot.

A snapshot is immutable, so its digests are summarised once in static binary
fuse filters, one per digest bucket. An incoming batch is grouped on its own;
its distinct digests are screened by the filters, and only those that may be in
the snapshot are joined with it, where the texts' bytes are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm import fuse_filter
from feedline.sources.executor import ship_by_value
from feedline.sources.storage import materialize

ship_by_value(__name__)

#: Distinct digests covered by one filter.
FILTER_KEYS = 250_000


def text_digest(text) -> F.Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes; NULL counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def digest_groups(digests: DataFrame) -> DataFrame:
    """Group one batch by digest: ``(text_sha256, keep_id, copies)``, the largest id staying."""
    return digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return groups.select("text_sha256", key.alias("key"), F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).alias("bucket"))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    made = fuse_filter.build(np.unique(rows.key.to_numpy()))
    return pd.DataFrame({"bucket": [rows.bucket.iloc[0]], "seed": [made.seed], "segment": [made.segment],
                         "segments": [made.segments], "prints": [made.prints.tobytes()]})


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary fuse filter per bucket of the snapshot's distinct digests."""
    return _bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(
        _build, "bucket long, seed long, segment long, segments long, prints binary")


def _screen(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    if filters.empty or rows.empty:
        return rows[["text_sha256"]].iloc[:0]
    f = filters.iloc[0]
    made = fuse_filter.FuseFilter(int(f.seed), int(f.segment), int(f.segments), np.frombuffer(f.prints, dtype=np.uint8))
    return rows.loc[made.may_contain(rows.key.to_numpy()), ["text_sha256"]]


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of ``incoming`` that the filters cannot rule out."""
    return filters.groupBy("bucket").cogroup(_bucketed(incoming, buckets).groupBy("bucket")).applyInPandas(
        _screen, "text_sha256 string")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find equal texts: one row per input row with the row of its group that stays.

    ``docs`` needs ``doc_id`` and ``text``. Returned: ``doc_id``, ``keep_id`` (the
    largest ``doc_id`` with this text), ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256``. NULL texts equal empty ones. Repeated rows count
    one by one in ``group_size`` and share ``kept``, as they share the id. Where no
    row of a group has an id, ``keep_id`` is NULL and its rows are kept.

    Half of the rows, chosen by a hash of the id, are the snapshot and the others
    the incoming batch.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256"))
    rows = materialize(rows.withColumn("incoming", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1))
    snapshot = materialize(digest_groups(rows.where("not incoming")))
    batch = materialize(digest_groups(rows.where("incoming")))
    buckets = max(snapshot.count(), batch.count()) // FILTER_KEYS + 1
    filters = materialize(build_filters(snapshot, buckets))
    maybe = screen(batch, filters, buckets)
    both = materialize(
        snapshot.toDF("text_sha256", "old_id", "old_copies").join(batch.join(maybe, "text_sha256", "left_semi"), "text_sha256"))
    same = _equal_bytes(docs, both)
    merged = both.join(same, "text_sha256", "left_semi").select(
        "text_sha256", F.greatest("old_id", "keep_id").alias("keep_id"), (F.col("old_copies") + F.col("copies")).alias("copies"))
    alone = snapshot.unionByName(batch).where("copies > 1").join(merged, "text_sha256", "left_anti")
    groups = merged.unionByName(alone)
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _equal_bytes(docs: DataFrame, both: DataFrame) -> DataFrame:
    """Digests whose representatives in snapshot and batch have the same bytes."""
    wanted = both.select("text_sha256", F.explode(F.array("old_id", "keep_id")).alias("id"))
    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (text.join(wanted, "id").where(text_digest(F.col("text")) == F.col("text_sha256"))
            .groupBy("text_sha256").agg(F.min("text").alias("x"), F.max("text").alias("y")).where("x = y").select("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: that with the largest ``doc_id``.

    Rows that repeat both id and text are told apart by nothing, so one of them stays.
    """
    found = materialize(exact_duplicates(docs))
    gone = found.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    twice = (found.where("kept and group_size > 1").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
             .count().where("count > 1").drop("count"))
    digest = text_digest(docs["text"])
    def same(few: DataFrame) -> F.Column:
        return docs["doc_id"].cast("long").eqNullSafe(few["_id"]) & (digest == few["_sha"])

    kept = docs.join(gone, same(gone), "left_anti")
    if twice.isEmpty():
        return kept
    once = docs.join(twice, same(twice), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(twice, same(twice), "left_anti").unionByName(once)
