"""Queries that write: format round trips, a full refresh, landed CSV files, replays to sharded streams.

Each function takes a session and the folder holding the input tables; its
outputs go to new folders and tables under the shared work root, and it
returns what was stored, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import deliveries, messages
from feedline.plans import jobs
from feedline.sources import csv_text, files, shards
from feedline.sources.storage import fresh_dir, fresh_name, read_table

RAW = "line_status_raw"
CSV_FILES = "status_csv_files"

# Header of the landed status CSV files.
STATUS_CSV_HEADER = ("Record_id", "TimeDetails", "Line", "Status", "Reason", "Route", "DelayTime")

# JSON keys of a shard record, each taken from the CSV field of the same name.
SHARD_FIELDS = ("Record_id", "TimeDetails", "Line", "Status", "Reason")


def _round_trip(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW)
    return files.round_trip(raw, fmt, fresh_dir(spark, f"{fmt}-round-trip"))


def parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed status table written as Parquet and read back."""
    return _round_trip(spark, tables_dir, "parquet")


def orc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed status table written as ORC and read back."""
    return _round_trip(spark, tables_dir, "orc")


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed status table written as JSON Lines and read back with its schema."""
    return _round_trip(spark, tables_dir, "json")


def tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed status table written as tab-separated text with a header, read back."""
    return _round_trip(spark, tables_dir, "tsv")


def delta_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed status table written as a Delta table and read back (needs the connector)."""
    return _round_trip(spark, tables_dir, "delta")


def full_refresh_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a curated table from every landed row with a route and a non-junk time."""
    raw = read_table(spark, tables_dir, RAW)
    target = fresh_name("status_full_refresh")
    return jobs.full_refresh(raw, target, fresh_dir(spark, "full-refresh"),
                             target_path=fresh_dir(spark, "status-full-refresh"))


def read_status_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed status CSV files; records of the wrong shape are quarantined.

    The files are parsed once into a staging folder; rejected records and
    per-file rejection counts are written from it to a new quarantine folder,
    and the returned rows are its well-formed records.
    """
    landed = read_table(spark, tables_dir, CSV_FILES)
    work = fresh_dir(spark, "csv-files")
    parsed = files.write_and_read_parquet(csv_text.csv_records(landed, STATUS_CSV_HEADER), f"{work}/parsed")
    records, rejected = csv_text.split_by_shape(parsed, STATUS_CSV_HEADER)
    files.write_parquet(rejected, f"{work}/quarantine/records")
    files.write_parquet(csv_text.rejected_per_file(rejected), f"{work}/quarantine/per_file")
    return records


def shard_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(PartitionKey, Data)`` for every landed CSV record: the first five fields as strings, after its ``keep`` columns.

    A missing or empty field is written as the empty string; extra fields are ignored.
    """
    named = records.select(*keep, *[F.get("fields", i).alias(name) for i, name in enumerate(SHARD_FIELDS)])
    return messages.encode_shard_records(named, "Record_id", {name: name for name in SHARD_FIELDS}, keep)


def numbered_shard_records(landed: DataFrame) -> DataFrame:
    """The shard records of landed CSV files with their ``file_id`` and ``position``."""
    records = csv_text.csv_records(landed, STATUS_CSV_HEADER)
    return shard_records(records, keep=("file_id", "position"))


def csv_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records of each landed CSV file are new, sent again unchanged, corrected or malformed."""
    return deliveries.delivery_audit(read_table(spark, tables_dir, CSV_FILES), STATUS_CSV_HEADER, "Record_id")


def replay_csv_path_to_shards(spark: SparkSession, csv_path: str, client_factory, stream: str, log_path: str,
                              fields=SHARD_FIELDS, key: str = "Record_id", max_attempts: int = 5) -> DataFrame:
    """Publish every record of header CSV files at ``csv_path`` to a sharded stream.

    Columns are read as text with the header's names; ``fields`` become the
    JSON keys of ``Data`` and ``key`` the partition key. Returns the outcomes.
    """
    rows = files.scan_csv(spark, csv_path)
    records = messages.encode_shard_records(rows, key, {name: name for name in fields})
    return shards.publish_shards(records, client_factory, stream, log_path, max_attempts=max_attempts)
