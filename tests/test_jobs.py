"""Catalog writes with aligned columns, load jobs, database sync and shard publishing."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from feedline.plans import jobs
from feedline.sources import files, shards, tables
from feedline.sources.jdbc import CatalogTableStore
from feedline.sources.storage import fresh_dir, fresh_name
from oracle import normalise

RAW_SCHEMA = "id bigint, timedetails string, line string, status string, reason string, delay_time string, route string"
KEYS = ["timedetails", "line", "status", "reason", "delay_time", "route"]
AT = dt.datetime(2024, 4, 1, 6, 0)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:8]}"


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Made-up landed status rows, with quotes, a header row, a NULL route and repeats.
ROWS = [
    (1, '"01/01/2024 08:00"', "Cobalt", "Minor Delays", "signal", "5", "Northbound"),
    (2, "01/01/2024 08:00", "Cobalt", "Severe Delays", "signal", "5", "'Northbound'"),
    (3, "01/01/2024 09:00", "Cobalt", "Good Service", None, "0", "Northbound"),
    (4, "01/01/2024 09:00", "Cobalt", "Good Service", None, "0", "Northbound"),
    (5, "timedetails", "line", "status", "reason", "delay_time", "route"),
    (6, "01/01/2024 10:00", "Amber", "Good Service", None, "NaN", None),
    (7, "02/01/2024 07:00", "Amber", "Part Closure", "works", "30", "Eastbound"),
]


def test_insert_aligns_by_name_and_rejects_missing_columns(spark):
    target = name("aligned")
    df = spark.createDataFrame([(1, "a", "b")], "record_id bigint, x string, y string")
    tables.create_empty_table(spark, target, df.schema, scratch() + "/t")
    tables.insert_append(df.select("y", "x", "record_id"), target)
    assert spark.table(target).collect()[0].asDict() == {"record_id": 1, "x": "a", "y": "b"}
    with pytest.raises(tables.MissingColumns):
        tables.insert_append(df.select("record_id", "x"), target)
    assert spark.table(target).count() == 1
    tables.insert_overwrite(df.select("x", "record_id", F.lit("z").alias("y")), target)
    assert spark.table(target).collect()[0].y == "z"


def test_incremental_load_creates_then_appends_nothing_on_rerun(spark):
    raw, target, work = raw_rows(spark, ROWS), name("curated"), scratch()
    first = jobs.incremental_load(raw, target, work + "/1", at=AT, target_path=work + "/table")
    rows = sorted(first.collect(), key=lambda r: r.record_id)
    assert [r.record_id for r in rows] == [1, 2, 3]
    assert [(r.timedetails, r.status, r.route) for r in rows] == [
        ("01/01/2024 08:00", "Delay", "Northbound"), ("01/01/2024 09:00", "Good Service", "Northbound"),
        ("02/01/2024 07:00", "Delay", "Eastbound")]
    assert jobs.incremental_load(raw, target, work + "/2", at=AT).count() == 0
    assert spark.table(target).count() == 3
    more = raw_rows(spark, [(8, "03/01/2024 07:00", "Amber", "Good Service", None, "0", "Eastbound")])
    assert [r.record_id for r in jobs.incremental_load(more, target, work + "/3", at=AT).collect()] == [4]


def test_backfill_equals_one_load_and_resumes(spark):
    raw, work = raw_rows(spark, ROWS), scratch()
    one = jobs.incremental_load(raw, name("one"), work + "/one", at=AT)
    target = name("backfill")
    rounds = jobs.batched_backfill(raw, target, work + "/bf", batch_size=2, at=AT)
    assert normalise(rounds.select(*KEYS).collect()) == normalise(one.select(*KEYS).collect())
    assert sorted(r[0] for r in rounds.select("record_id").collect()) == [1, 2, 3]
    again = jobs.batched_backfill(raw, target, work + "/bf", batch_size=2, at=AT)
    assert again.count() == 3 and spark.table(target).count() == 3


def test_load_round_finishes_a_staged_round_without_duplicates(spark):
    raw, work, target = raw_rows(spark, ROWS), scratch(), name("resume")
    jobs.load_round(raw, target, work + "/r0", at=AT)
    assert len(glob.glob(work + "/r0/attempt=*/_SUCCESS")) == 1
    # Simulate a stop after the append but before the round was marked done.
    shutil.rmtree(work + "/r0/done")
    jobs.load_round(raw, target, work + "/r0", at=AT)
    assert spark.table(target).count() == 3
    assert len(glob.glob(work + "/r0/attempt=*/_SUCCESS")) == 1
    assert jobs.appended_rows(spark, work).count() == 3


def test_full_refresh_replaces_rows_and_keeps_junk_filter(spark):
    raw, target, work = raw_rows(spark, ROWS), name("refresh"), scratch()
    first = jobs.full_refresh(raw, target, work + "/1", at=AT, target_path=work + "/t")
    assert first.count() == 5  # the NULL route row and the exact header row go
    assert first.agg(F.countDistinct("record_id")).first()[0] == 5
    jobs.full_refresh(raw.filter("id = 7"), target, work + "/2", at=AT)
    assert spark.table(target).count() == 1


def test_append_load_strips_route_quotes_and_continues_ids(spark):
    raw, target, work = raw_rows(spark, ROWS), name("append"), scratch()
    tables.save_table(spark.createDataFrame([(41, *[None] * 6, AT)], jobs.CURATED_SCHEMA), target, path=work + "/t")
    out = jobs.append_load(raw, target, work + "/a", at=AT)
    assert out.count() == 6 and out.agg(F.min("record_id")).first()[0] > 41
    assert "'Northbound'" not in [r.route for r in out.collect()]
    assert spark.table(target).count() == 7


def test_sync_purges_and_writes_the_same_difference_to_both_sinks(spark):
    work = scratch()
    mirror = name("mirror")
    db = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 8), "Cobalt", "Good Service", None, None, "N"),
         (None, "Cobalt", "Good Service", None, None, "N")],
        "Timestamp timestamp_ntz, line string, status string, reason string, delay_time string, route string")
    tables.save_table(db, mirror, path=work + "/mirror")
    source = spark.createDataFrame(
        [("01/01/2024 08:00", "Cobalt", "Good Service", "N/A", "NaN", "N"),
         ("01/01/2024 09:00", "Cobalt", "Minor Delays", "x", "5", "N"),
         ("01/01/2024 09:00", "Cobalt", "Minor Delays", "x", "5", "N"),
         ("Timestamp", "line", "status", "reason", "delay_time", "route")],
        "Timestamp string, line string, status string, reason string, delay_time string, route string")
    store, archive = CatalogTableStore(mirror), name("archive")
    diff = jobs.sync_to_database(source, store, archive, work + "/s1", archive_path=work + "/archive")
    assert [r.reason for r in diff.collect()] == ["x"]
    assert spark.table(mirror).filter("Timestamp IS NULL").count() == 0
    assert spark.table(mirror).count() == 2
    assert normalise(spark.table(archive).collect()) == normalise(diff.collect())
    assert jobs.sync_to_database(source, store, archive, work + "/s2").count() == 0
    assert spark.table(archive).count() == 1


def test_load_with_two_keys_keeps_one_row_for_each(spark):
    target, work = name("two_keys"), scratch()
    got = jobs.incremental_load(raw_rows(spark, ROWS), target, work + "/1", keys=["line", "route"], at=AT)
    assert sorted((r.record_id, r.line, r.timedetails) for r in got.collect()) == [
        (1, "Amber", "02/01/2024 07:00"), (2, "Cobalt", "01/01/2024 08:00")]
    assert jobs.incremental_load(raw_rows(spark, ROWS), target, work + "/2", keys=["line", "route"], at=AT).count() == 0


def test_load_round_stopped_before_its_target_exists(spark):
    work, target = scratch(), name("late_target")
    staged = jobs.new_curated_rows(raw_rows(spark, ROWS), None, at=AT)
    jobs.stage(staged, work + "/r0/attempt=a1")
    jobs.load_round(raw_rows(spark, ROWS), target, work + "/r0", at=AT, target_path=work + "/t")
    assert spark.table(target).count() == 3


def test_sync_stopped_between_its_sinks_is_finished(spark, monkeypatch):
    work, mirror, archive = scratch(), name("mirror"), name("archive")
    columns = "line string, status string, reason string, delay_time string, route string"
    # Made-up mirror and source rows.
    db = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8), "Cobalt", "Good Service", None, None, "N")],
                               "Timestamp timestamp_ntz, " + columns)
    tables.save_table(db, mirror, path=work + "/mirror")
    source = spark.createDataFrame([("01/01/2024 09:00", "Cobalt", "Minor Delays", "x", "5", "N")],
                                   "Timestamp string, " + columns)
    store = CatalogTableStore(mirror)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "save_table", stop)
        with pytest.raises(RuntimeError):
            jobs.sync_to_database(source, store, archive, work + "/s", archive_path=work + "/archive")
    for _ in range(2):
        jobs.sync_to_database(source, store, archive, work + "/s", archive_path=work + "/archive")
        assert (spark.table(mirror).count(), spark.table(archive).count()) == (2, 1)


def test_purge_removes_header_text(spark):
    work, table = scratch(), name("texts")
    # Made-up rows whose time column is text.
    tables.save_table(spark.createDataFrame([("Timestamp", "a"), ("01/01/2024 09:00", "b"), (None, "c")],
                                            "Timestamp string, line string"), table, path=work + "/t")
    assert jobs.purge_invalid(CatalogTableStore(table), spark, work + "/p")
    assert [r.line for r in spark.table(table).collect()] == ["b"]


def test_repaired_mirror_equals_its_source(spark):
    """Made-up rows: surplus copies, a stale row, one without a time and a missing one."""
    columns = "line string, status string, reason string, delay_time string, route string"
    source = spark.createDataFrame(
        [("01/01/2024 08:00", "A", "s", "N/A", "1", "N")] * 2 + [("01/01/2024 09:00", "A", "s", None, "1", "N"), ("1/1/2024 9:00", "B", "s", "", "1", "N")],
        "Timestamp string, " + columns)
    at = [dt.datetime(2024, 1, 1, h) for h in (8, 9, 10)]
    held = [(at[0], "A", "s", None, "1", "N")] * 3 + [(at[2], "A", "s", None, "1", "N"), (None, "A", "s", None, "1", "N")]
    mirror, work = name("mirror"), scratch()
    spark.createDataFrame(held, "Timestamp timestamp_ntz, " + columns).write.option("path", work + "/m").saveAsTable(mirror)
    store = CatalogTableStore(mirror)
    changed = jobs.repair_mirror(source, store, work + "/r1")
    want = {("delete", at[0], 2), ("insert", at[1], 1), ("delete", at[2], 1), ("delete", None, 1)}
    assert {(r.action, r.Timestamp, r.copies) for r in changed.collect()} == want
    assert sorted(r.Timestamp for r in spark.table(mirror).collect()) == at[:2]
    # The run again, as after a stop before its end, and a new run.
    assert {(r.action, r.Timestamp, r.copies) for r in jobs.repair_mirror(source, store, work + "/r1").collect()} == want
    assert jobs.repair_mirror(source, store, work + "/r2").count() == 0


def test_nightly_run_stopped_and_repeated(spark, monkeypatch):
    work, curated, mirror, archive = scratch(), name("curated"), name("mirror"), name("archive")
    spark.createDataFrame([], "Timestamp timestamp_ntz, line string, status string, reason string, delay_time string, route string").write.option(
        "path", work + "/m").saveAsTable(mirror)
    store = CatalogTableStore(mirror)

    def run(folder):
        got = jobs.nightly_run(raw_rows(spark, ROWS), curated, store, archive, work + folder, work + "/c", work + "/a")
        return {r.stage: r.row_count for r in got.collect()}

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "sync_to_database", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run("/n1")
    first = run("/n1")
    assert first == run("/n1")
    assert first["landed"] == len(ROWS) == first["rejected"] + first["repeated"] + first["known"] + first["loaded"]
    assert first["loaded"] == spark.table(curated).count() and first["mirrored"] == spark.table(mirror).count()
    again = run("/n2")
    assert (again["loaded"], again["purged"], again["mirrored"], again["known"]) == (0, 0, 0, first["loaded"])


def test_formats_replace_earlier_output(spark):
    work = scratch()
    spark.createDataFrame([("1", "a")], "id string, x string").write.option("header", True).csv(work + "/csv")
    schema = spark.read.option("header", True).csv(work + "/csv").schema
    for _ in range(2):
        report = jobs.convert_formats(spark, work + "/csv", work + "/out", ["json", "tsv"], schema, mode="overwrite")
        assert {tuple(r) for r in report.collect()} == {("json", 1, 0, 0), ("tsv", 1, 0, 0)}


def test_formats_are_compared_by_row_only_after_a_loss(spark, monkeypatch):
    work, schema = scratch(), "id string, x string"
    source = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), ("3", "")], schema)
    files.write_csv(source, work + "/csv")
    report = jobs.convert_formats(spark, work + "/csv", work + "/out", ["json", "orc"], source.schema)
    assert {tuple(r) for r in report.collect()} == {("json", 4, 0, 0), ("orc", 4, 0, 0)}
    assert "Exchange" not in report._jdf.queryExecution().toString()
    write = files.round_trip

    def lossy(df, fmt, path, mode):
        back = write(df, fmt, path, mode)
        return back.dropDuplicates().fillna("", ["x"]) if fmt == "json" else back

    monkeypatch.setattr(files, "round_trip", lossy)
    report = jobs.convert_formats(spark, work + "/csv", work + "/lossy", ["json", "orc"], source.schema)
    assert {tuple(r) for r in report.collect()} == {("json", 3, 2, 1), ("orc", 4, 0, 0)}


def test_partitioned_table_keeps_empty_texts_and_nulls_apart(spark):
    rows = [(1, ""), (2, None), (3, "a/b=c"), (4, " "), (5, "A"), (6, "a")]
    df, name = spark.createDataFrame(rows, "no long, line string"), fresh_name("by_line")
    path = fresh_dir(spark, "by-line")
    for _ in range(2):
        tables.save_table(df, name, path=path, partition_by=["line"])
    stored = spark.table(name)
    assert sorted(tuple(r) for r in stored.select("no", "line").collect()) == sorted(rows * 2)
    assert len(spark.sql(f"SHOW PARTITIONS {name}").collect()) == len(rows)
