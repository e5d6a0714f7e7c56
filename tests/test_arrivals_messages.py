"""Arrival payload parsing, message encoding and the estimate-based queries."""

from __future__ import annotations

import json
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedline.operators import arrivals
from feedline.plans import arrivals as arrival_queries
from feedline.plans import status
from oracle import normalise

POLL_SCHEMA = "poll_id bigint, endpoint string, polled_at timestamp, http_status int, body string"


def _polls(spark, bodies):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 8, 0)
    return spark.createDataFrame([(i, "e", t, 200, b) for i, b in enumerate(bodies)], POLL_SCHEMA)


def test_bodies_give_the_right_number_of_records(spark):
    # Made-up response bodies: two objects, one object, empty, truncated, HTML, NULL.
    bodies = ['[{"id": "1", "timeToStation": 5}, {"id": "2", "timeToStation": "7"}]', '{"id": "3"}', "[]",
              '[{"id": "4"', "<html>503</html>", None]
    obs = Observation("parse")
    recs = arrivals.parse_payloads(_polls(spark, bodies), observation=obs)
    got = recs.select("poll_id", "id", "timeToStation").collect()
    assert normalise(got) == normalise([(0, "1", 5), (0, "2", None), (1, "3", None)])
    assert obs.get == {"polls": 6, "polls_without_records": 4}


def test_encoded_messages_parse_back_to_the_records(spark, data_root):
    tables = os.path.join(data_root, "odd")
    recs = arrival_queries.parse_arrival_payloads(spark, tables).drop("poll_id", "polled_at").collect()
    msgs = arrival_queries.encode_arrival_messages(spark, tables).collect()
    fields = arrivals.ARRIVAL_FIELDS
    decoded = [tuple(json.loads(m.value).get(f) for f in fields) for m in msgs]
    assert normalise(decoded) == normalise([tuple(r) for r in recs])
    assert all(m.key == json.loads(m.value).get("id") for m in msgs)


def test_poll_outcomes_add_up(spark, data_root):
    health = arrival_queries.poll_health_by_endpoint(spark, os.path.join(data_root, "odd"))
    bad = health.filter(F.col("ok") + F.col("empty") + F.col("failed") != F.col("polls")).count()
    assert bad == 0


def arrival_exact_vehicles_sql() -> str:
    from feedline.plans import reference_sql

    records = reference_sql("parse_arrival_payloads").rsplit("SELECT * FROM records", 1)[0]
    return records + 'SELECT "lineName", count(DISTINCT "vehicleId") FROM records GROUP BY ALL'


def test_delay_quantiles_are_within_one_percent_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.line: r for r in status.approx_delay_quantiles_per_line(spark, tables).collect()}
    reports = status._reports(spark, tables).filter("delayed").filter(F.col("delay_time").rlike("^[0-9]+$"))
    values = {}
    for r in reports.select("line", F.col("delay_time").cast("bigint").alias("d")).collect():
        values.setdefault(r.line, []).append(r.d)
    assert got.keys() == values.keys()
    for line, ds in values.items():
        ds.sort()
        n = len(ds)
        assert got[line].n == n
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_generic_json_records_keep_other_columns(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, '[{"a": "x", "b": 2}, {"a": "y"}]'), (2, '{"a": "z", "b": "no"}'), (3, "[]"),
                                (4, "oops")], "k int, j string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    got = arrivals.parse_json_records(df, "j", schema).collect()
    assert normalise(got) == normalise([(1, "x", 2), (1, "y", None), (2, "z", None)])
