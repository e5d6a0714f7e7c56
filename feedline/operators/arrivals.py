"""Arrival predictions from landed responses of a polled arrivals endpoint.

A poll row holds one response body: a JSON array of prediction objects, a
lone object, or something unusable (``[]``, truncated JSON, an HTML error
page, NULL). Bodies are parsed on the executors with a declared schema, so no
inference job runs and a field of the wrong type becomes NULL while the other
fields of its record stay.

Per-arrival results (latest prediction, drift) are aggregates of a struct
keyed by the arrival id; they combine partially on each map task, so an id
seen in many polls is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import text

# The prediction fields kept from each record, in output order.
ARRIVAL_FIELDS = (
    "id", "stationName", "lineName", "towards", "expectedArrival", "vehicleId", "platformName",
    "direction", "destinationName", "timestamp", "timeToStation", "currentLocation", "timeToLive",
)

ARRIVAL_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name == "timeToStation" else T.StringType(), True)
    for name in ARRIVAL_FIELDS
])


# How a JSON value's own type is named when it has the type of a declared column.
_JSON_TYPES = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}


def json_records(col: str, schema: T.StructType) -> Column:
    """The objects in a JSON text as an array of records; a lone object is one record.

    ``[]`` gives an empty array; malformed text and NULL give NULL. A value that is not of its column's
    JSON type (for text, bigint and boolean columns) is NULL: a number is no text, and text no number.
    Array elements that are no objects are left out; only arrays that hold such elements are parsed twice.
    """
    raw = "struct<" + ", ".join(f"`{f.name}`: variant" for f in schema.fields) + ">"
    found = (f"coalesce(filter(from_json(`{col}`, 'array<{raw}>'), x -> x is not null), "
             f"transform(filter(try_cast(try_parse_json(`{col}`) AS array<variant>), "
             f"x -> schema_of_variant(x) LIKE 'OBJECT%'), x -> from_json(to_json(x), '{raw}')))")

    def value(f: T.StructField) -> str:
        kind = f.dataType.simpleString()
        cast = f"try_cast(r.`{f.name}` AS {kind})"
        return f"if(schema_of_variant(r.`{f.name}`) = '{_JSON_TYPES[kind]}', {cast}, NULL)" if kind in _JSON_TYPES else cast

    typed = ", ".join(f"'{f.name}', {value(f)}" for f in schema.fields)
    return F.expr(f"transform({found}, r -> named_struct({typed}))")


def parsed_body(body: str = "body", schema: T.StructType = ARRIVAL_SCHEMA) -> Column:
    """A response body as an array of records (see :func:`json_records`)."""
    return json_records(body, schema)


def fields_schema(*names: str) -> T.StructType:
    """The declared schema of some prediction fields, so that only those are read."""
    return T.StructType([ARRIVAL_SCHEMA[name] for name in names])


def parse_payloads(polls: DataFrame, schema: T.StructType = ARRIVAL_SCHEMA, observation: Observation | None = None,
                   keep: Sequence[str] = ("poll_id", "polled_at"), position: str | None = None) -> DataFrame:
    """One row per prediction record: the ``keep`` columns of its poll and the schema's fields.

    With ``position``, a column of that name tells the record's place in its body, from 0.
    With an ``observation``, the number of polls and of polls whose body
    yields no record are recorded as metrics of the same job
    (``polls``, ``polls_without_records``), without another pass.
    """
    with_records = polls.select(*keep, parsed_body("body", schema).alias("_records"))
    if observation is not None:
        with_records = with_records.observe(
            observation,
            F.count(F.lit(1)).alias("polls"),
            F.count_if(F.coalesce(F.size("_records"), F.lit(0)) <= 0).alias("polls_without_records"),
        )
    records = with_records.select(*keep, F.posexplode("_records").alias("_at", "_r"))
    place = [F.col("_at").alias(position)] if position else []
    return records.select(*keep, *place, *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def with_instants(records: DataFrame) -> DataFrame:
    """Add ``expected_at`` and ``observed_at``: the ISO times read as UTC instants."""
    return records.withColumns({
        "expected_at": text.iso_instant("expectedArrival"),
        "observed_at": text.iso_instant("timestamp"),
    })


def latest_per_arrival(records: DataFrame, position: str = "position") -> DataFrame:
    """For each non-NULL id, the record from its latest poll (ties: largest poll_id), there the last one."""
    cols = [c for c in records.columns if c not in ("id", "polled_at", "poll_id", position)]
    latest = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("polled_at", "poll_id", position, *cols)).alias("_l"))
    )
    return latest.select("id", *[F.col(f"_l.{c}").alias(c) for c in ["polled_at", "poll_id"] + cols])


def drift_per_arrival(records: DataFrame) -> DataFrame:
    """Per id: polls seen, predicted time in its first and last poll, and the drift."""
    timed = with_instants(records).filter(F.col("id").isNotNull() & F.col("expected_at").isNotNull())
    per_id = timed.groupBy("id").agg(
        F.countDistinct("poll_id").alias("polls"),
        F.min(F.struct("polled_at", "poll_id", "expected_at")).alias("_first"),
        F.max(F.struct("polled_at", "poll_id", "expected_at")).alias("_last"),
    )
    first, last = F.col("_first.expected_at"), F.col("_last.expected_at")
    drift_seconds = ((F.unix_micros(last) - F.unix_micros(first)) / F.lit(1_000_000)).cast("bigint")
    return per_id.select(
        "id", "polls", first.alias("first_expected"), last.alias("last_expected"),
        drift_seconds.alias("drift_seconds"),
    )


def headways(latest: DataFrame) -> DataFrame:
    """Seconds between consecutive predicted arrivals at each station platform.

    A window partition is one platform's arrivals, which grow with the time
    span covered (a bounded arrival rate), not with the number of polls.
    """
    timed = with_instants(latest).filter(
        F.col("stationName").isNotNull() & F.col("platformName").isNotNull() & F.col("expected_at").isNotNull()
    )
    w = Window.partitionBy("stationName", "platformName").orderBy("expected_at", "id")
    prev = F.lag("expected_at").over(w)
    gap = ((F.unix_micros(F.col("expected_at")) - F.unix_micros(prev)) / F.lit(1_000_000)).cast("bigint")
    return timed.withColumn("headway_seconds", gap).filter(F.col("headway_seconds").isNotNull()).select(
        "id", "stationName", "platformName", F.col("expected_at").alias("expected_arrival"), "headway_seconds"
    )


def body_kind():
    """``array``, ``object`` or NULL (not valid JSON, or another JSON value)."""
    return (
        F.when(F.json_array_length("body").isNotNull(), F.lit("array"))
        .when(F.json_object_keys("body").isNotNull(), F.lit("object"))
    )


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Classify each poll as ok, empty or failed, with the records an ok body holds."""
    kind = body_kind()
    failed = (
        F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("body").isNull() | kind.isNull()
    )
    n = F.when(kind == "array", F.json_array_length("body")).otherwise(F.lit(1))
    outcome = F.when(failed, F.lit("failed")).when(n == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return polls.withColumn("outcome", outcome).withColumn(
        "records", F.when(F.col("outcome") == "ok", n).otherwise(F.lit(0)).cast("bigint")
    )


def poll_health(polls: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: polls, ok, empty, failed and records in ok bodies.

    Bodies are classified where they are read; only the narrow outcome rows
    are deduplicated on ``poll_id`` (a poll stored twice counts once).
    """
    classified = poll_outcomes(polls).select("poll_id", "endpoint", "polled_at", "outcome", "records")
    outcomes = classified.dropDuplicates(["poll_id"])
    return outcomes.groupBy("endpoint", text.utc_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.sum("records").cast("bigint").alias("records"),
    )


def parse_json_records(df: DataFrame, col: str, schema: T.StructType) -> DataFrame:
    """Expand a JSON text column into one row per record, fields by ``schema``.

    An array gives one row per object, a lone object one row; ``[]``,
    malformed text and NULL give none. The other columns of ``df`` are kept.
    """
    others = [c for c in df.columns if c != col]
    exploded = df.select(*others, F.explode(json_records(col, schema)).alias("_r"))
    return exploded.select(*others, *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def poll_gaps(polls: DataFrame, long_gap_seconds: int = 60) -> DataFrame:
    """Per endpoint and UTC day: polls, the longest gap between successive polls, long gaps.

    A gap belongs to the day of the later poll; the first poll of a day is
    compared with the endpoint's last poll of an earlier day. Windows run per
    endpoint and day, so a partition holds one day of one endpoint's polls;
    the hand-over between days is a small per-day aggregate.
    """
    distinct = polls.select("poll_id", "endpoint", "polled_at").dropDuplicates(["poll_id"]).withColumn(
        "day", text.utc_date("polled_at"))
    bounds = distinct.groupBy("endpoint", "day").agg(F.max("polled_at").alias("_last"))
    carry = bounds.withColumn(
        "_prev_day_last", F.lag("_last").over(Window.partitionBy("endpoint").orderBy("day"))).drop("_last")
    w = Window.partitionBy("endpoint", "day").orderBy("polled_at", "poll_id")
    prev = F.coalesce(F.lag("polled_at").over(w), F.col("_prev_day_last"))
    gaps = distinct.join(carry, ["endpoint", "day"]).withColumn(
        "_gap", (F.unix_micros("polled_at") - F.unix_micros(prev)) / F.lit(1_000_000))
    return gaps.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max("_gap").cast("bigint").alias("max_gap_seconds"),
        F.count_if(F.col("_gap") > long_gap_seconds).alias("long_gaps"),
    )
