"""Lossless file round trips, the Delta connector check, and CSV text parsing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pytest

from feedline.operators import deliveries
from feedline.plans import loads
from feedline.sources import csv_text, files
from oracle import normalise

AWKWARD = [
    (1, None, "", "  padded  ", "tab\there", "two\nlines", 'say "hi"'),
    (2, "\\N", '""', "comma, inside", "'", "crlf\r\nend", " "),
    (3, "NULL", "null", "é ü ñ", "\t", "", None),
    (4, "lone\rreturn", "ends in crlf\r\n", '"', '"starts quoted', "blank\n\nlines", "\\"),
]
SCHEMA = "id bigint, a string, b string, c string, d string, e string, f string"


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "tsv", "csv"])
def test_round_trip_keeps_every_value(spark, fmt):
    df = spark.createDataFrame(AWKWARD * 2, SCHEMA)
    back = files.round_trip(df, fmt, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    assert back.schema == df.schema
    assert normalise(back.collect()) == normalise(df.collect())


def test_round_trip_keeps_existing_output_unless_told_to_replace_it(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    files.round_trip(df, "tsv", path)
    with pytest.raises(Exception):
        files.round_trip(df.limit(1), "tsv", path)
    assert files.read_format(spark, "tsv", path, df.schema).count() == len(AWKWARD)
    assert files.round_trip(df.limit(1), "tsv", path, mode="overwrite").count() == 1


def test_delta_without_connector_fails_clearly_and_writes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/delta"
    with pytest.raises(files.ConnectorMissing, match="Delta"):
        files.write_delta(spark.createDataFrame(AWKWARD, SCHEMA), path)
    assert not os.path.exists(path)


def _files_df(spark, contents):
    return spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "file_id bigint, content string")


def _brute_force(contents, header):
    """Parse with Python's csv module, marking empty unquoted fields as NULL by re-reading quoting."""
    good, bad = [], []
    for fid, text in enumerate(contents):
        text = text.lstrip("﻿")
        for rec in csv.reader(io.StringIO(text, newline="")):
            if not rec or rec == [""] or rec == list(header):
                continue
            (good if len(rec) == len(header) else bad).append((fid, *rec))
    return good, bad


def test_csv_text_parsing_matches_a_brute_force_parser(spark):
    header = loads.STATUS_CSV_HEADER
    head = ",".join(header)
    # Made-up landed files: CRLF endings, a byte-order mark, a quoted multi-line
    # reason with doubled quotes and commas, a repeated header, short and long rows.
    contents = [
        "﻿" + head + "\r\n1,01/01/2024 00:05,Cedar,Good Service,,Outer Loop,0\r\n"
        '2,01/01/2024 00:10,Cedar,Minor Delays,"a ""quoted"", reason\nover lines",Outer Loop,5\r\n',
        head + "\n3,01/01/2024 01:00,Amber, Good Service ,x,North,0\n" + head + "\n"
        "4,01/01/2024 02:00,Amber,Part Closure,short\n5,a,b,c,d,e,f,g\n6,,,,,,\n",
        head + "\n",
    ]
    records, rejected = csv_text.parse_csv_files(_files_df(spark, contents), header)
    good, bad = _brute_force(contents, header)
    got = [tuple("" if v is None else v for v in r) for r in records.collect()]
    assert normalise(got) == normalise(good)
    assert rejected.count() == len(bad) == 2
    row6 = records.filter("Record_id = '6'").first()
    assert row6.TimeDetails is None and row6.Reason is None


def test_shard_records_pad_missing_fields(spark):
    head = ",".join(loads.STATUS_CSV_HEADER)
    contents = [head + "\n7,t,L\n8,t,L,S,R,Route,5,extra\n"]
    recs = csv_text.csv_records(_files_df(spark, contents), loads.STATUS_CSV_HEADER)
    out = {r.PartitionKey: r.Data for r in loads.shard_records(recs).collect()}
    import json

    assert json.loads(out["7"]) == {"Record_id": "7", "TimeDetails": "t", "Line": "L", "Status": "", "Reason": ""}
    assert json.loads(out["8"])["Reason"] == "R"


def test_landed_files_parse_like_python_csv(spark, data_root):
    import duckdb

    tables = os.path.join(data_root, "odd")
    contents = {fid: text for fid, text in duckdb.sql(
        f"SELECT file_id, content FROM read_parquet('{tables}/status_csv_files.parquet')").fetchall()}
    expected = []
    for fid, content in contents.items():
        for rec in csv.reader(io.StringIO(content.lstrip("﻿"), newline="")):
            if rec and rec != list(loads.STATUS_CSV_HEADER) and len(rec) == 7:
                expected.append((fid, *rec))
    got = [(r[0], *("" if v is None else v for v in r[1:])) for r in loads.read_status_csv_files(spark, tables).collect()]
    assert normalise(got) == normalise(expected)


def test_quotes_inside_unquoted_fields_are_text(spark):
    """Made-up records with quotes where they open no field."""
    header = ["a", "b"]
    content = 'a,b\n1,a 5" pipe\n2,"x, ""y""\nz"\n"a",b\n3,5"\n"4",""\n'
    records, rejected = csv_text.parse_csv_files(_files_df(spark, [content]), header)
    assert [(r.a, r.b) for r in records.collect()] == [
        ("1", 'a 5" pipe'), ("2", 'x, "y"\nz'), ("3", '5"'), ("4", "")]
    assert rejected.count() == 0


def test_delivery_audit_matches_plain_loops(spark, data_root):
    header = loads.STATUS_CSV_HEADER
    line = ",".join(header) + "\n"
    # Made-up deliveries: the second corrects, repeats and adds, the third is empty, the fourth has a malformed record.
    bodies = [line + "1,t,A,s,,R,0\n2,t,A,s,,R,0\n2,t,A,s,,R,0\n", line + "1,t,B,s,,R,0\n2,t,A,s,\"\",R,0\n,x,y,z,,,\n3,,,,,,\n", line,
              line + "1,t,A,s,,R,0\n1,short\n,x,y,z,,,\n"]
    landed = [(i, f"f{i}", dt.datetime(2024, 1, 4 - i % 2, 5), b) for i, b in enumerate(bodies)]
    for folder in (None, "odd"):
        if folder:
            files_df = spark.read.parquet(os.path.join(data_root, folder, "status_csv_files.parquet"))
            landed = [tuple(r) for r in files_df.select("file_id", "file_name", "landed_at", "content").collect()]
        else:
            files_df = spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, content string")
        last, want = {}, []
        for file_id, file_name, _, content in sorted(landed, key=lambda r: (r[2], r[0])):
            counts = dict(added=0, unchanged=0, changed=0, malformed=0)
            for rec in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline="")):
                if not rec or rec == list(header):
                    continue
                if len(rec) != 7:
                    counts["malformed"] += 1
                    continue
                counts["added" if rec[0] not in last else "unchanged" if last[rec[0]] == rec else "changed"] += 1
                last[rec[0]] = rec
            want.append((file_id, file_name, *counts.values()))
        got = deliveries.delivery_audit(files_df, header, "Record_id").collect()
        assert sorted(map(tuple, got)) == sorted(want)
