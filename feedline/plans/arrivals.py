"""Queries over the landed responses of the polled arrivals endpoint.

Each function takes a session and the folder holding ``arrival_polls`` (and
``line_directory`` where a join needs it) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline.functions import text
from feedline.operators import arrivals, asof, cleaning, enrich, messages, predictions, timeline
from feedline.operators.arrivals import ARRIVAL_FIELDS
from feedline.sources.storage import read_table

POLLS = "arrival_polls"
DIRECTORY = "line_directory"
REPORTS = "line_status_raw"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.parse_payloads(read_table(spark, tables_dir, POLLS))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.latest_per_arrival(
        arrivals.parse_payloads(read_table(spark, tables_dir, POLLS), position="position"))


def parse_arrival_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival prediction of every landed response, with a declared schema.

    Polls and polls without any record are counted on the way, as the query's observed metrics ``arrival_payloads``.
    """
    return arrivals.parse_payloads(read_table(spark, tables_dir, POLLS), observation=Observation("arrival_payloads"))


def encode_arrival_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed prediction as a keyed JSON message (key: the arrival id)."""
    return messages.encode_messages(_records(spark, tables_dir), "id", ARRIVAL_FIELDS)


def latest_prediction_per_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent prediction of each arrival over all polls."""
    latest = _latest(spark, tables_dir)
    return latest.select(
        "id", "stationName", "lineName", "vehicleId",
        text.iso_instant("expectedArrival").alias("expected_arrival"),
        F.col("timeToStation").alias("time_to_station"),
        "polled_at",
    )


def prediction_drift_per_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each arrival's predicted time moved between its first and last poll."""
    return arrivals.drift_per_arrival(_records(spark, tables_dir))


def station_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predicted arrivals per station and UTC hour of the latest prediction."""
    latest = arrivals.with_instants(_latest(spark, tables_dir)).filter(F.col("expected_at").isNotNull())
    return latest.groupBy("stationName", text.utc_hour_start("expected_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def platform_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive predicted arrivals at each station platform."""
    return arrivals.headways(_latest(spark, tables_dir))


def poll_health_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and day: polls that succeeded, came back empty or failed."""
    return arrivals.poll_health(read_table(spark, tables_dir, POLLS))


def arrivals_by_line_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predicted arrivals per mode and line, joined to the line directory."""
    pairs = _records(spark, tables_dir).filter(F.col("id").isNotNull() & F.col("lineName").isNotNull())
    pairs = pairs.select("id", F.col("lineName").alias("line")).distinct()
    directory = read_table(spark, tables_dir, DIRECTORY).select("line", "mode")
    joined = enrich.lookup_join(pairs, directory, "line")
    return joined.groupBy("mode", "line").agg(F.count(F.lit(1)).alias("predictions"))


def busiest_stations_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most distinct predicted arrivals."""
    recs = _records(spark, tables_dir).filter(F.col("id").isNotNull() & F.col("stationName").isNotNull())
    per_station = recs.select("stationName", "id").distinct().groupBy("stationName").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    order = [F.col("arrivals").desc(), F.col("stationName").asc()]
    return timeline.top_k(per_station, k, order)


def approx_distinct_vehicles_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per line name (HyperLogLog++, 1% error)."""
    recs = _records(spark, tables_dir)
    return recs.groupBy("lineName").agg(F.approx_count_distinct("vehicleId", 0.01).alias("vehicles"))


def endpoint_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and day: polls, the longest silence between polls, and gaps over a minute."""
    return arrivals.poll_gaps(read_table(spark, tables_dir, POLLS).select("poll_id", "endpoint", "polled_at"))


def inferred_arrival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Between which two answers each train arrived, and by how much its first prediction missed that."""
    return predictions.inferred_arrivals(read_table(spark, tables_dir, POLLS))


def arrival_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and line, how far first predictions were from last ones."""
    return predictions.prediction_accuracy(read_table(spark, tables_dir, POLLS))


def segment_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted seconds between successive stations of each line."""
    return predictions.run_times(read_table(spark, tables_dir, POLLS))


def feed_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that the arrivals feed really sends, by type of value."""
    return predictions.field_profile(read_table(spark, tables_dir, POLLS))


def trains_by_reported_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trains polls predict for a line while it reports a delay, and while it reports good service.

    Report times are read as UTC. Polls before a line's first report count as ``Unknown``.
    """
    states = timeline.line_states(cleaning.parsed_rows(read_table(spark, tables_dir, REPORTS))).select(
        "line", F.unix_micros(F.to_utc_timestamp(F.col("t").cast("timestamp"), F.current_timezone())).alias("at"), "state")
    polls = predictions.trains_per_poll(read_table(spark, tables_dir, POLLS)).withColumn("at", F.unix_micros("polled_at"))
    found = asof.join_as_of(polls, states, "line", "at", "state")
    return found.groupBy("line", F.coalesce("state", F.lit("Unknown")).alias("state")).agg(
        F.count(F.lit(1)).alias("polls"), F.avg("trains").alias("mean_trains"))
