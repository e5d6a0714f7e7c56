"""Exact quantiles, as-of joins and what polls tell about arrivals, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from feedline.operators import arrivals
from feedline.operators.quantiles import exact_quantiles

POLLS = "poll_id long, endpoint string, polled_at timestamp, body string"


def at(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def iso(seconds: int) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_exact_quantiles_of_a_group_that_holds_most_rows(spark):
    rnd = random.Random(1)
    rows = [("big", rnd.randrange(500)) for _ in range(3000)] + [(None, v) for v in (5, 1, None)] + [("one", -4), ("none", None)]
    got = {r.k: (r.low, r.mid, r.high) for r in exact_quantiles(
        spark.createDataFrame(rows, "k string, v long").repartition(5), ["k"], "v", {"low": 10, "mid": 50, "high": 90}).collect()}
    want = {}
    for k in ("big", None, "one"):
        values = sorted(v for key, v in rows if key == k and v is not None)
        want[k] = tuple(values[math.ceil(len(values) * q / 100) - 1] for q in (10, 50, 90))
    assert got == want


def test_fields_of_another_type_are_null_and_the_last_record_of_an_id_counts(spark):
    body = [{"id": 5, "stationName": "x"}, {"id": "a", "stationName": ["x"], "timeToStation": "7"}, "text", {"id": "a", "timeToStation": 7}]
    polls = spark.createDataFrame([(1, "e", at(0), json.dumps(body)), (2, "e", at(0), '[{"id": "b"}, {"i')], POLLS)
    records = arrivals.parse_payloads(polls, arrivals.fields_schema("id", "stationName", "timeToStation"), position="position")
    assert [tuple(r)[2:] for r in records.orderBy("position").collect()] == [
        (0, None, "x", None), (1, "a", None, None), (2, "a", None, 7)]
    assert [(r.id, r.timeToStation) for r in arrivals.latest_per_arrival(records).collect()] == [("a", 7)]
