"""Results that must not depend on stray characters, missing tables or how files are cut."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import text
from feedline.operators import arrivals, enrich
from feedline.plans import lookups, status, streams
from feedline.sources.csv_text import csv_records
from oracle import normalise


def test_a_trailing_newline_is_not_part_of_a_time(spark):
    rows = spark.createDataFrame([("01/02/2024 10:00\n",), ("01/02/2024 10:00",)], "t string")
    assert [r[0] is None for r in rows.select(text.parse_report_time("t")).collect()] == [True, False]


def test_a_missing_target_counts_as_empty(spark, data_root, tmp_path):
    os.symlink(os.path.join(data_root, "odd", "line_status_raw.parquet"), tmp_path / "line_status_raw.parquet")
    assert status.high_water_mark(spark, str(tmp_path)).first()[0] == 0
    assert status.anti_join_new_reports(spark, str(tmp_path)).count() > 0


def test_a_quoted_header_line_is_no_record(spark):
    files = spark.createDataFrame([(1, '"a","b"\n1,2\na,b\n3,\n')], "file_id long, content string")
    assert [r.fields for r in csv_records(files, ["a", "b"]).collect()] == [["1", "2"], ["3", None]]


def test_alerts_do_not_depend_on_how_the_table_is_cut_into_files(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{tables}/line_status_raw.parquet")
    raw.repartition(100, F.xxhash64("id")).write.parquet(f"{tmp_path}/line_status_raw.parquet")
    assert normalise(streams.stream_delay_alerts(spark, str(tmp_path)).collect()) == normalise(
        streams.stream_delay_alerts(spark, tables).collect())


def test_arrays_with_other_elements_give_their_objects(spark):
    # Made-up response bodies.
    bodies = ['[{"id":"a"},5]', '[null,{"id":"b"}]', '{"id":"c"}', "[]", "[{", None, '["{}"]']
    schema = T.StructType([T.StructField("id", T.StringType())])
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    got = arrivals.parse_json_records(rows, "body", schema).collect()
    assert sorted((r.n, r.id) for r in got) == [(0, "a"), (1, "b"), (2, "c")]


def test_row_functions_keep_large_integers(spark):
    rows = spark.createDataFrame([("A", "9007199254740993"), ("A", None), ("A", "9" * 20)], "line string, delay_time string")
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("value", T.LongType())])
    got = enrich.map_with_lookup(rows, lookups.adjust_delay, {}, ["line", "delay_time"], schema).collect()
    assert [r.value for r in got] == [9007199254740993, None, None]
