"""Streaming jobs over several landed files: ordering, late rows and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from feedline.plans import jobs
from feedline.streaming import common
from feedline.streaming import reports as report_streams
from feedline.streaming.common import read_landed
from oracle import normalise

RAW_SCHEMA = "id bigint, timedetails string, line string, status string, reason string, delay_time string, route string"
POLL_SCHEMA = "poll_id bigint, endpoint string, polled_at timestamp, http_status int, body string"


class Landing:
    """A folder where test files land one Parquet file at a time."""

    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.path = self.root + "/landing"
        self.n = 0

    def land(self, rows):
        df = self.spark.createDataFrame(rows, self.schema).coalesce(1)
        df.write.mode("append").parquet(self.path)
        self.n += 1

    def stream(self, files=1):
        return read_landed(self.spark, self.path, self.spark.createDataFrame([], self.schema).schema,
                           max_files_per_trigger=files)

    def dir(self, label):
        return f"{self.root}/{label}"


def status_row(i, hour, line, status, delay="5"):
    return (i, f"01/01/2024 {hour:02d}:00", line, status, "r", delay, "N")


def test_delay_alerts_across_batches_and_restart(spark):
    land = Landing(spark, RAW_SCHEMA)
    land.land([status_row(1, 8, "A", "Good Service"), status_row(2, 9, "A", "'Minor Delays'"),
               status_row(3, 9, "B", "Severe Delays")])
    land.land([status_row(4, 10, "A", "Minor Delays"), status_row(2, 9, "A", "'Minor Delays'"),
               status_row(5, 11, "A", "Good Service")])
    out, ckpt = land.dir("alerts"), land.dir("ckpt")
    got = report_streams.run_delay_alerts(land.stream(), out, ckpt).collect()
    assert normalise(got) == normalise([(2, "A", "Minor Delays"), (3, "B", "Severe Delays")])
    land.land([status_row(6, 12, "A", "Part Closure"), status_row(7, 12, "B", "Good Service")])
    got = report_streams.run_delay_alerts(land.stream(), out, ckpt).collect()
    assert normalise(got) == normalise([(2, "A", "Minor Delays"), (3, "B", "Severe Delays"), (6, "A", "Part Closure")])


def test_delay_alerts_take_in_rows_that_land_late(spark):
    land = Landing(spark, RAW_SCHEMA)
    land.land([status_row(1, 8, "A", "Good Service"), status_row(5, 9, "A", "Minor Delays"), status_row(9, 9, "A", "Part Closure")])
    out, ckpt = land.dir("alerts"), land.dir("ckpt")
    assert normalise(report_streams.run_delay_alerts(land.stream(), out, ckpt).collect()) == normalise([(5, "A", "Minor Delays")])
    land.land([status_row(3, 8, "A", "Severe Delays"), status_row(7, 9, "A", "Good Service")])
    got = report_streams.run_delay_alerts(land.stream(), out, ckpt).collect()
    assert normalise(got) == normalise([(3, "A", "Severe Delays"), (9, "A", "Part Closure")])


def test_delay_windows_count_late_rows_once(spark):
    land = Landing(spark, RAW_SCHEMA)
    land.land([status_row(1, 8, "A", "Good Service"), status_row(2, 9, "A", "Minor Delays")])
    land.land([status_row(3, 8, "A", "Severe Delays"), status_row(2, 9, "A", "Minor Delays"),
               status_row(4, 8, "A", "Good Service")])
    got = report_streams.run_line_delay_windows(land.stream(), land.dir("w"), land.dir("ckpt")).collect()
    assert normalise(got) == normalise([("A", dt.datetime(2024, 1, 1, 8), 2, 1), ("A", dt.datetime(2024, 1, 1, 9), 1, 1)])


def test_reports_to_curated_restarts_without_duplicates(spark):
    land = Landing(spark, RAW_SCHEMA)
    land.land([status_row(1, 8, "A", "Good Service"), status_row(2, 9, "A", "Minor Delays")])
    land.land([status_row(3, 9, "A", "Severe Delays"), status_row(4, 10, "B", "Good Service")])
    target = f"curated_{uuid.uuid4().hex[:8]}"
    work, ckpt = land.dir("work"), land.dir("ckpt")
    first = report_streams.reports_to_curated(land.stream(), target, work, ckpt, target_path=land.dir("t"))
    assert first.count() == 3
    land.land([status_row(5, 9, "A", "Part Closure"), status_row(6, 11, "B", "Good Service")])
    again = report_streams.reports_to_curated(land.stream(), target, work, ckpt)
    assert again.count() == 4 and spark.table(target).count() == 4
    ids = sorted(r[0] for r in again.select("record_id").collect())
    assert ids == [1, 2, 3, 4]
    whole = jobs.new_curated_rows(spark.read.parquet(land.path), None)
    assert normalise(again.select(*jobs.CURATED_COLUMNS[1:-1]).collect()) == normalise(
        whole.select(*jobs.CURATED_COLUMNS[1:-1]).collect())


def poll(pid, minute, arrivals):
    body = json.dumps([{"id": a, "vehicleId": v, "stationName": "S", "expectedArrival": "2024-01-01T09:00:00Z"}
                       for a, v in arrivals])
    return (pid, "e", dt.datetime(2024, 1, 1, 8, 0) + dt.timedelta(minutes=minute), 200, body)


def test_csv_stream_loads_the_clean_reports_of_all_files(spark, data_root):
    import os

    from feedline.operators import cleaning
    from feedline.plans import loads, streams

    tables = os.path.join(data_root, "odd")
    got = streams.stream_csv_files_to_curated(spark, tables)
    records = loads.read_status_csv_files(spark, tables).selectExpr(
        "TimeDetails AS timedetails", "Line AS line", "Status AS status", "Reason AS reason",
        "DelayTime AS delay_time", "Route AS route")
    expected = cleaning.clean_reports(records).collect()
    assert normalise(got.select(*cleaning.REPORT_KEYS).collect()) == normalise(expected)
    assert got.agg({"record_id": "min"}).first()[0] >= 1
    assert got.select("record_id").distinct().count() == got.count()


def test_topic_stream_publishes_what_the_batch_encoding_gives(spark, data_root):
    import os

    from feedline.plans import arrivals, streams

    tables = os.path.join(data_root, "odd")
    published = streams.arrivals_to_topic(spark, tables).collect()
    batch = arrivals.encode_arrival_messages(spark, tables).collect()
    assert normalise([(m.key, json.dumps(json.loads(m.value), sort_keys=True)) for m in published]) == normalise(
        [(m.key, json.dumps(json.loads(m.value), sort_keys=True)) for m in batch])


def test_rows_of_one_micro_batch_are_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/versions"
    rows = spark.range(0, 40_000, 1, 8)
    common.write_version(rows, root, 0)
    common.write_version(rows, root, 0)
    with_small_limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "16k"}
    for key, value in with_small_limits.items():
        spark.conf.set(key, value)
    try:
        got = common.read_all_versions(spark, root, rows.schema)
        per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key in with_small_limits:
            spark.conf.unset(key)
    assert sum(per_task) == 40_000 and max(per_task) < 20_000
