"""Queries that enrich landed status rows from the small line directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import text
from feedline.operators import enrich
from feedline.sources.storage import read_table
from feedline.sources.executor import ship_by_value

ship_by_value(__name__)

RAW = "line_status_raw"
DIRECTORY = "line_directory"


def line_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows joined to the line directory on the exact line name."""
    raw = read_table(spark, tables_dir, RAW)
    directory = read_table(spark, tables_dir, DIRECTORY)
    joined = enrich.lookup_join(raw, directory, "line")
    return joined.select("line", "id", "timedetails", "status", "reason", "delay_time", "route",
                         "line_name", "mode", "adjust_minutes", "in_service")


def _delay_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW)
    value = text.digits_to_long(text.strip_quote_runs("delay_time"))
    return raw.select("id", "line", value.alias("value")).filter(
        F.col("line").isNotNull() & F.col("value").isNotNull()
    )


def broadcast_delay_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported delay plus its line's adjustment minutes (0 for unknown lines)."""
    directory = read_table(spark, tables_dir, DIRECTORY)
    adjusted = enrich.broadcast_add(_delay_pairs(spark, tables_dir), "line", "value", directory,
                                    "line", "adjust_minutes", "adjusted")
    return adjusted.select("id", "line", "adjusted")


def adjust_delay(line, delay_time, lookup):
    """Row function: the delay in minutes plus the line's adjustment, or NULL.

    ``delay_time`` counts when, after removing quote runs at both ends, it is
    a non-empty string of ASCII digits; a result beyond 64 bits gives NULL.
    """
    if delay_time is None:
        return line, None
    digits = delay_time.strip("'\"")
    if not digits or not all("0" <= ch <= "9" for ch in digits):
        return line, None
    value = int(digits) + int(lookup.get(line, 0))
    return line, value if value < 1 << 63 else None


def map_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows through a Python row function sharing the line-adjustment dictionary."""
    raw = read_table(spark, tables_dir, RAW)
    lookup = enrich.collect_side_input(read_table(spark, tables_dir, DIRECTORY), "line", "adjust_minutes")
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("value", T.LongType())])
    return enrich.map_with_lookup(raw, adjust_delay, lookup, ["line", "delay_time"], schema, passthrough=["id"])


def loaded_report_id(timedetails, line, status, reason, delay_time, route, lookup):
    """Row function: the record id under which a landed row's report was loaded, or 0."""
    cleaned = [v if v is None else v.strip("'\"") for v in (timedetails, status, reason, delay_time, route)]
    if cleaned[1] is not None and cleaned[1] != text.GOOD_SERVICE:
        cleaned[1] = text.DELAY
    return (lookup.get((cleaned[0], line, *cleaned[1:]), 0),)


def trace_loaded_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed row, the lowest record id under which the curated table holds its report."""
    columns = ["timedetails", "line", "status", "reason", "delay_time", "route"]
    ids = read_table(spark, tables_dir, "status_loaded").groupBy(*columns).agg(F.min("record_id").alias("record_id"))
    key = [F.col(c) if c == "line" else text.strip_quote_runs(c) for c in columns]
    key[2] = text.recode_status(key[2])
    # The dictionary's columns are renamed, as the landed rows have the same ones.
    named = ids.toDF(*[f"key_{c}" for c in columns], "record_id")
    return enrich.map_with_dictionary(read_table(spark, tables_dir, RAW), loaded_report_id, named, "record_id", key, columns,
                                      T.StructType([T.StructField("loaded_as", T.LongType())]), passthrough=["id"])
