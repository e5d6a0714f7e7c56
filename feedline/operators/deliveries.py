"""Comparing what successive deliveries of records hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.ordered import value_before
from feedline.sources import csv_text


def delivery_audit(files: DataFrame, header: Sequence[str], key: str, content: str = "content") -> DataFrame:
    """Per delivered CSV file: how many records are new, sent again unchanged, changed or malformed.

    ``files`` has ``file_id``, ``file_name``, ``landed_at`` and the text. Records are taken in the order of landing,
    file id and place in the file, and compared with the latest earlier one of the same ``key``; all fields must be equal
    once unquoted. Records without exactly the header's number of fields are malformed and are compared with nothing.
    Every file has a row.
    """
    records = csv_text.csv_records(files, header, content, keep=("file_id", "landed_at"))
    fields = F.transform("fields", lambda f: F.coalesce(f, F.lit("")))
    records = records.select("file_id", "landed_at", "position", (F.col("n_fields") == len(header)).alias("whole"), fields.alias("fields"))
    whole = records.filter("whole").select(
        "file_id", "landed_at", "position", F.get("fields", F.lit(list(header).index(key))).alias("key"),
        F.sha2(F.to_json("fields"), 256).alias("content"), F.to_date("landed_at").alias("day"))
    compared = value_before(whole, ["key"], ["landed_at", "file_id", "position"], "content", "day")
    kind = F.when(F.col("before").isNull(), "added").when(F.col("before") == F.col("content"), "unchanged").otherwise("changed")
    kinds = compared.select("file_id", kind.alias("kind")).unionByName(
        records.filter("NOT whole").select("file_id", F.lit("malformed").alias("kind")))
    counts = kinds.groupBy("file_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("added", "unchanged", "changed", "malformed")])
    return files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
