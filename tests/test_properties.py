"""Property tests: random inputs against brute-force answers."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedline.operators import ids
from feedline.sources import files
from oracle import normalise

# Any text except the NUL character, which the text formats reserve to mark NULL.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12)
ROWS = st.lists(st.tuples(st.none() | TEXT, st.none() | TEXT), min_size=1, max_size=40)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS, fmt=st.sampled_from(["tsv", "csv", "json"]))
def test_text_formats_round_trip_any_text(spark, rows, fmt):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id bigint, a string, b string")
    back = files.round_trip(df, fmt, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    assert normalise(back.collect()) == normalise(df.collect())


@SLOW
@given(keys=st.lists(st.tuples(st.none() | TEXT, st.integers(-5, 5)), min_size=1, max_size=60, unique=True),
       parts=st.integers(1, 6), start=st.integers(0, 1000))
def test_dense_ids_match_a_sorted_numbering(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "k string, n int").repartition(parts)
    got = {(r.k, r.n): r.record_id for r in ids.assign_dense_ids(df, ["k", "n"], start, num_blocks=3).collect()}
    order = sorted(keys, key=lambda r: ((r[0] is not None, (r[0] or "").encode("utf-8")), r[1]))
    assert got == {key: start + i + 1 for i, key in enumerate(order)}


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'\n\r\té')), max_size=8)


@SLOW
@given(records=st.lists(st.lists(FIELD, min_size=1, max_size=9), min_size=1, max_size=25),
       crlf=st.booleans(), bom=st.booleans())
def test_csv_text_parser_matches_python_csv(spark, records, crlf, bom):
    import csv
    import io

    from feedline.sources import csv_text

    header = ["A", "B", "C"]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    writer.writerows(records)
    content = ("﻿" if bom else "") + out.getvalue()
    files_df = spark.createDataFrame([(1, content)], "file_id bigint, content string")
    got = csv_text.csv_records(files_df, header).collect()
    # A blank line is no record; a line holding one quoted empty field is one.
    expected = [r for r in csv.reader(io.StringIO(content.lstrip("﻿"), newline="")) if r and r != header]
    assert [["" if v is None else v for v in r.fields] for r in got] == expected


@SLOW
@given(day=st.integers(0, 35), month=st.integers(0, 14), year=st.integers(1999, 2031), hour=st.integers(0, 26),
       minute=st.integers(0, 61), pad=st.booleans(), suffix=st.sampled_from(["", ":00", " ", "x"]))
def test_report_time_parse_matches_strptime(spark, day, month, year, hour, minute, pad, suffix):
    import datetime as dt
    import re

    from feedline.functions import text

    fmt = "{:02d}/{:02d}/{:04d} {:02d}:{:02d}" if pad else "{}/{}/{} {}:{}"
    value = fmt.format(day, month, year, hour, minute) + suffix
    try:
        expected = dt.datetime.strptime(value, "%d/%m/%Y %H:%M")
        if not re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", value):
            expected = None
    except ValueError:
        expected = None
    got = spark.createDataFrame([(value,)], "v string").select(text.parse_report_time("v")).first()[0]
    assert got == expected


# Made-up pools of dirty landed values: quotes, header text, DDL fragments, blanks, NULLs.
TIMES = [None, "", "  ", "\t", "timedetails", '"TimeDetails"', "id int", "LINES TERMINATED BY \n",
         "01/01/2024 08:00", '""01/01/2024 08:00\'', "1/1/2024 8:00", "'timedetails String'"]
ROUTES = [None, "", "Northbound", '"Northbound"', "'", "Inner Loop'"]
STATUSES = [None, "Good Service", "'Good Service'", "good service", "Minor Delays", '""Severe Delays"']
OTHERS = [None, "", "N/A", "'x'", "5"]


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(TIMES), st.sampled_from([None, "Cobalt", " Amber"]),
                               st.sampled_from(STATUSES), st.sampled_from(OTHERS), st.sampled_from(OTHERS),
                               st.sampled_from(ROUTES)), min_size=1, max_size=60))
def test_clean_reports_match_a_python_cleaner(spark, rows):
    from feedline.operators import cleaning

    def strip(v):
        return None if v is None else v.strip("'\"")

    junk = set(cleaning.JUNK_TIMEDETAILS)
    expected = set()
    for t, line, status, reason, delay, route in rows:
        t, status, reason, delay, route = map(strip, (t, status, reason, delay, route))
        if route is None or t is None or t.strip(" ") == "" or "timedetails" in t.lower() or t in junk:
            continue
        status = status if status in (None, "Good Service") else "Delay"
        expected.add((t, line, status, reason, delay, route))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "id bigint, timedetails string, line string, status string, reason string, "
                               "delay_time string, route string")
    got = cleaning.clean_reports(df).collect()
    assert normalise(got) == normalise(sorted(expected, key=repr))
