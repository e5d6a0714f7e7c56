"""Publishing to a sharded stream: rejected records are sent again, and a stopped replay is resumed."""

from __future__ import annotations

import tempfile

import pytest

from feedline.sources import shards
from feedline.sources.executor import ship_by_value

ship_by_value(__name__)


class MadeUpClient:
    """Stands in for a stream: rejects key 17 once and key 99 always."""

    def __init__(self):
        self.rejected = set()

    def put_records(self, StreamName, Records):
        assert len(Records) <= shards.MAX_BATCH_RECORDS
        out = []
        for r in Records:
            refuse = r["PartitionKey"] == "99" or (r["PartitionKey"] == "17" and "17" not in self.rejected)
            self.rejected.add(r["PartitionKey"])
            out.append({"ErrorCode": "Throttled"} if refuse else {"SequenceNumber": "1"})
        return {"FailedRecordCount": 0, "Records": out}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_publish_resends_only_rejected_records(spark):
    records = spark.createDataFrame([(str(i), f"d{i}") for i in range(1200)], "PartitionKey string, Data string")
    out = shards.publish_shards(records.repartition(3), MadeUpClient, "s", scratch() + "/log", max_attempts=3, backoff_seconds=0)
    attempts = {r.PartitionKey: (r.attempts, r.delivered) for r in out.collect()}
    assert attempts["17"] == (2, True)
    assert attempts["99"] == (3, False)
    assert {v for k, v in attempts.items() if k not in ("17", "99")} == {(1, True)}
    assert shards.delivered(out).count() == 1199
    assert [r.PartitionKey for r in shards.failed(out).collect()] == ["99"]


def test_resumed_replay_sends_what_the_log_lacks(spark, monkeypatch):
    rows = [(i // 10, i % 10, "same", "d") for i in range(95)] + [(9, 7, "99", "d")]
    records, log = spark.createDataFrame(rows, "file_id long, position long, PartitionKey string, Data string"), scratch() + "/log"

    def run():
        got = shards.resume_publishing(records, ["file_id", "position"], MadeUpClient, "s", log, max_attempts=2, backoff_seconds=0)
        return {(r.file_id, r.position) for r in got.collect()}

    publish, sent = shards.publish_shards, []

    def stops_at_the_third_part(*args, **options):
        if len(sent) == 2:
            raise RuntimeError("stopped")
        sent.append(publish(*args, **options).count())

    monkeypatch.setattr(shards, "publish_shards", stops_at_the_third_part)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(shards, "publish_shards", publish)
    rest = run()
    assert len(rest) in (95 - sum(sent), 96 - sum(sent)) and (9, 7) not in rest
    assert run() == set()


def test_resuming_sorts_no_records(spark, monkeypatch):
    records, log = spark.range(50).selectExpr("id", "string(id) AS PartitionKey", "'d' AS Data"), scratch() + "/log"
    records.filter("id < 45").selectExpr("id", "true AS delivered").write.parquet(log + "/attempt=a1")
    plans, write = [], shards.write_and_read_parquet

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(shards, "write_and_read_parquet", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = shards.resume_publishing(records, ["id"], MadeUpClient, "s", log, parts=1, backoff_seconds=0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.id for r in got.collect()) == [45, 46, 47, 48, 49]
    assert "Sort" not in plans[0]
