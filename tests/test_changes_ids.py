"""Anti-joins, set difference, high-water marks, id assignment and lookups."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators import changes, enrich, ids
from feedline.plans import lookups
from oracle import normalise


def test_anti_join_and_except_null_semantics(spark):
    incoming = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c"), (3, "c")], "k int, v string")
    existing = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    null_safe = changes.anti_join_new(incoming, existing, ["k", "v"]).collect()
    plain = changes.anti_join_new(incoming, existing, ["k", "v"], null_safe=False).collect()
    assert normalise(null_safe) == normalise([(3, "c"), (3, "c")])
    assert normalise(plain) == normalise([(3, "c"), (3, "c"), (1, None), (1, None)])
    assert normalise(changes.except_rows(incoming, existing.select("v", "k")).collect()) == normalise([(3, "c")])
    assert changes.anti_join_new(incoming, None, ["k", "v"]).count() == 5


def test_high_water_mark(spark):
    empty = spark.createDataFrame([], "record_id bigint")
    seven = spark.createDataFrame([(3,), (7,), (7,)], "record_id bigint")
    assert changes.high_water_mark_value(None) == 0
    assert changes.high_water_mark_value(empty) == 0
    assert changes.high_water_mark_value(seven) == 7
    assert changes.high_water_mark(seven).collect()[0].max_record_id == 7


def test_dedupe_keeps_smallest_order_value(spark):
    df = spark.createDataFrame([(5, "a", "x"), (2, "a", "y"), (9, None, "z"), (4, None, "w")], "id bigint, k string, p string")
    got = changes.dedupe(df, ["k"], order_by=["id"]).collect()
    assert normalise(got) == normalise([(2, "a", "y"), (4, None, "w")])


def test_dense_ids_follow_key_order_and_ignore_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, "a", "b", "é", "B"]), rng.randint(0, 50)) for _ in range(400)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "k string, n int")
    expected = sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode("utf-8")), r[1]))
    for parts in (1, 3, 11):
        got = ids.assign_dense_ids(df.repartition(parts), ["k", "n"], start_after=100, num_blocks=4).collect()
        by_id = sorted(got, key=lambda r: r.record_id)
        assert [r.record_id for r in by_id] == list(range(101, 101 + len(rows)))
        assert [(r.k, r.n) for r in by_id] == expected


def test_unique_ids(spark):
    df = spark.range(1000).repartition(7)
    got = ids.continue_unique_ids(df, 41).agg(F.min("record_id"), F.countDistinct("record_id"), F.count("*")).first()
    assert got[0] > 41 and got[1] == got[2] == 1000
    assert ids.assign_unique_ids(df).agg(F.min("uid")).first()[0] >= 0


def test_lookup_joins_agree_whether_broadcast_or_shuffled(spark, capsys, scratch):
    pairs = spark.createDataFrame([("A", 10), ("B", 20), ("C", 30), ("Z", 5), ("A", 10)], "key string, value bigint")
    lookup = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "key string, add bigint")
    added = enrich.broadcast_add(pairs, "key", "value", lookup, "key", "add", "out").select("key", "out")
    assert normalise(added.collect()) == normalise([("A", 11), ("B", 22), ("C", 33), ("Z", 5), ("A", 11)])
    lookup.write.parquet(scratch + "/lookup")
    stored = spark.read.parquet(scratch + "/lookup")
    expected = normalise([("A", 10, 1), ("B", 20, 2), ("C", 30, 3), ("A", 10, 1)])
    joined = enrich.lookup_join(pairs, stored, "key")
    assert normalise(joined.collect()) == expected
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.lookup_join(pairs, stored, "key")
        assert normalise(shuffled.collect()) == expected
        shuffled.explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_map_with_lookup_matches_broadcast_add(spark):
    rows = pd.DataFrame({"id": [1, 2, 3, 4, 5], "line": ["A", "Z", None, "A", "B"],
                         "delay_time": ["'10'", "5", "7", "NaN", None]})
    df = spark.createDataFrame(rows)
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("value", T.LongType())])
    got = enrich.map_with_lookup(df, lookups.adjust_delay, {"A": 1, "B": 2}, ["line", "delay_time"], schema,
                                 passthrough=["id"]).collect()
    assert normalise(got) == normalise([(1, "A", 11), (2, "Z", 5), (3, None, 7), (4, "A", None), (5, "B", None)])


def test_dense_ids_number_rows_inside_blocks(spark, capsys):
    df = spark.range(2000).selectExpr("cast(id % 97 as string) AS k", "id")
    ids.assign_dense_ids(df, ["k", "id"], num_blocks=4).explain()
    plan = capsys.readouterr().out
    # Rows are numbered in windows partitioned by block; the only window
    # without a partition runs over the per-block counts (one row per block).
    assert "windowspecdefinition(_block" in plan
    unpartitioned = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(_block" not in line]
    assert all("_n" in line for line in unpartitioned)
