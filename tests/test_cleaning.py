"""Edge cases of the row-cleaning operators and column expressions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedline.functions import text
from feedline.operators import cleaning

RAW_SCHEMA = "id bigint, timedetails string, line string, status string, reason string, delay_time string, route string"


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_strip_quote_runs(spark):
    rows = [("\"\"a'",), ("a'b",), ('"',), (None,), (' "a" ',), ('a"\n',), ("'\"x\"'",)]
    df = spark.createDataFrame(rows, "v string").select(text.strip_quote_runs("v").alias("v"))
    assert values(df, "v") == ["a", "a'b", "", None, ' "a" ', 'a"\n', "x"]


def test_parse_report_time_is_strict(spark):
    rows = [("01/02/2024 10:00",), ("Timestamp",), ("31/02/2024 10:00",), ("1/2/2024 10:00",),
            ("01/02/2024 10:00:30",), ("01/02/2024 24:00",), (None,), (" 01/02/2024 10:00",)]
    df = spark.createDataFrame(rows, "v string").select(text.parse_report_time("v").alias("t"))
    got = values(df, "t")
    assert got[0] == dt.datetime(2024, 2, 1, 10, 0)
    assert got[1:] == [None] * 7
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


def test_nullify_sentinels_is_exact_and_leaves_numbers(spark):
    df = spark.createDataFrame([("N/A", 1.0), ("NaN", float("nan")), ("n/a", 2.0), (" N/A", 3.0)], "s string, x double")
    out = cleaning.nullify_sentinels(df).collect()
    assert [r.s for r in out] == [None, None, "n/a", " N/A"]
    assert math.isnan(out[1].x)


def test_recode_status(spark):
    df = spark.createDataFrame([("Good Service",), ("Part Closure",), ("good service",), (None,), ("Good Service ",)],
                               "status string")
    assert values(cleaning.recode_status(df), "status") == ["Good Service", "Delay", "Delay", None, "Delay"]


def test_drop_header_rows_and_blank(spark):
    rows = [(1, "timedetails"), (2, "xTimeDetailsx"), (3, None), (4, ""), (5, "  "), (6, "\t"), (7, "01/01/2024 00:00")]
    df = spark.createDataFrame(rows, "id bigint, timedetails string")
    assert sorted(values(cleaning.drop_header_rows(df), "id")) == [4, 5, 6, 7]
    assert sorted(values(cleaning.drop_blank(df), "id")) == [1, 2, 6, 7]


def test_drop_denylisted_is_exact(spark):
    rows = [(1, "timedetails"), (2, "timedetails "), (3, '"TimeDetails"'), (4, "LINES TERMINATED BY \n"),
            (5, "LINES TERMINATED BY "), (6, "FIELD TERMINATED BY "), (7, None)]
    df = spark.createDataFrame(rows, "id bigint, timedetails string")
    assert sorted(values(cleaning.drop_denylisted(df), "id")) == [2, 3, 5]


def test_to_int32_strict(spark):
    df = spark.createDataFrame([("12",), ("-5",), ("+7",), ("NaN",), ("",), (None,), ("007",), ("1.5",)], "v string")
    assert values(df.select(text.to_int32_strict("v").alias("d")), "d") == [12, -5, 7, None, None, None, 7, None]
    too_big = spark.createDataFrame([("2147483648",)], "v string").select(text.to_int32_strict("v"))
    with pytest.raises(Exception):
        too_big.collect()


def test_rejection_rule_order(spark):
    rows = [(1, None, None), (2, None, "r"), (3, "  ", "r"), (4, "TimeDetails", "r"), (5, "id int", "r"),
            (6, "01/01/2024 00:00", "r")]
    df = spark.createDataFrame(rows, "id bigint, timedetails string, route string")
    got = dict(df.select("id", cleaning.rejection_rule().alias("rule")).collect())
    assert got == {1: "null_route", 2: "null_time", 3: "blank_time", 4: "header", 5: "junk", 6: None}


def test_clean_reports_recodes_before_deduplicating(spark):
    # Made-up landed rows: the same report as Minor and as Severe delays, and a
    # row with a NULL reason landed twice.
    rows = [
        (1, "01/01/2024 08:00", "Cobalt", "Minor Delays", "x", "5", "Northbound"),
        (2, "01/01/2024 08:00", "Cobalt", "'Severe Delays'", "x", "5", "Northbound"),
        (3, "01/01/2024 09:00", "Cobalt", "Good Service", None, "0", "\"Northbound\""),
        (4, "01/01/2024 09:00", "Cobalt", "Good Service", None, "0", "Northbound"),
        (5, "timedetails", "line", "status", "reason", "delay_time", "route"),
    ]
    out = cleaning.clean_reports(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted((r.timedetails, r.status, r.reason) for r in out if r.reason) == [("01/01/2024 08:00", "Delay", "x")]
    assert len(out) == 2


def test_parsed_reports_keeps_line_as_stored(spark):
    rows = [(1, "01/01/2024 08:00", "cobalt", "Good Service", None, "0", "N"),
            (2, "01/01/2024 08:00", "Cobalt", "Good Service", None, "0", "N"),
            (3, "01/01/2024 08:00", None, "Good Service", None, "0", "N")]
    out = cleaning.parsed_reports(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted(values(out, "line")) == ["Cobalt", "cobalt"]


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-01-03T23:30:22Z",)], "s string").select(text.iso_instant("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(text.utc_date("ts").alias("d"), F.date_format(text.utc_hour_start("ts"), "HH").alias("h")).first()
        micros = df.select(F.unix_micros(text.utc_hour_start("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2024, 1, 3)
    assert micros == int(dt.datetime(2024, 1, 3, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
