"""Board changes between polls, on made-up answers that land in one go or in parts."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from feedline.streaming import changelog

POLLS = "endpoint string, poll_id long, body string"


def made_up_polls() -> list[tuple]:
    """Invented answers of two endpoints: repeated ids, no id, empty, lone objects, failures, polls stored twice."""
    rnd = random.Random(4)
    polls = []
    for n in range(60):
        records = [{"id": rnd.choice("abcde"), "stationName": rnd.choice(["X", "x", None]), "timestamp": str(n), "timeToStation": n,
                    "other": n} for _ in range(rnd.randrange(5))]
        body = json.dumps(rnd.choice([records, records, records, [], {"id": "lone"}, [{"stationName": "X"}, 3]]))
        polls.append((rnd.choice(["e", "f"]), n, rnd.choice([body] * 6 + [None, "<html>", body[:-1], "3"])))
    return polls


def wanted(polls: list[tuple]) -> set:
    boards, out = {}, set()
    for endpoint, n, body in polls:
        try:
            answer = json.loads(body or "")
        except ValueError:
            continue
        if not isinstance(answer, (list, dict)):
            continue
        records = [r for r in (answer if isinstance(answer, list) else [answer]) if isinstance(r, dict) and r.get("id")]
        now = {r["id"]: {k: v for k, v in r.items() if v is not None and k != "other"} for r in records}
        before = boards.get(endpoint, {})
        for key in now.keys() | before.keys():
            told = [{k: v for k, v in b[key].items() if k not in changelog.CLOCK_FIELDS} if key in b else None for b in (now, before)]
            if told[0] != told[1]:
                out.add((endpoint, n, key, json.dumps(now[key], sort_keys=True) if key in now else None))
        boards[endpoint] = now
    return out


def test_no_polls_give_no_changes(spark):
    none = spark.createDataFrame([], POLLS).withColumn("published", F.lit(False))
    assert changelog.board_changes(none).isEmpty()


def test_large_answers_are_compared_by_more_tasks(spark, monkeypatch):
    answers = spark.createDataFrame([p for p in made_up_polls() if p[2] and p[2][0] == "["], POLLS).withColumn("published", F.lit(False))
    whole = sorted(map(str, changelog.board_changes(answers).collect()))
    monkeypatch.setattr(changelog, "_BYTES_IN_TASK", 100)
    dealt = changelog.board_changes(answers)
    assert dealt.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(str, dealt.collect())) == whole
