"""Streaming queries over the landed tables, each run until all landed data is processed.

Each function reads its table as a stream (the file stream source), runs the
streaming job with a new checkpoint under the shared work root, and returns
the job's result read back from its sink. Running a job again on the same
checkpoint processes only data landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.sources.storage import fresh_dir, fresh_name
from feedline.streaming import arrivals as arrival_streams
from feedline.streaming import changelog
from feedline.streaming import reports as report_streams
from feedline.streaming.common import MAX_FILES_PER_TRIGGER, landed_table_path, read_landed


def landed_stream(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a streaming DataFrame with its stored schema."""
    path = landed_table_path(tables_dir, name)
    return read_landed(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def arrivals_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polled prediction as a keyed JSON message, published as polls land.

    Publishes to a Parquet folder standing in for the topic (no broker
    connector in this deployment) and returns the published messages.
    """
    sink = arrival_streams.TopicSink(format="parquet", path=fresh_dir(spark, "arrivals-topic"))
    arrival_streams.to_topic(landed_stream(spark, tables_dir, "arrival_polls"), sink,
                             fresh_dir(spark, "arrivals-topic-checkpoint"))
    return spark.read.schema("key string, value string").parquet(sink.path)


def arrivals_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed and vanished arrivals of each answer, published to a Parquet folder standing in for the topic.

    The backlog is one micro-batch, as its files need not be in the order of the polls.
    """
    topic = fresh_dir(spark, "arrivals-changes")
    changelog.publish_changes(
        landed_stream(spark, tables_dir, "arrival_polls", None), arrival_streams.TopicSink("parquet", path=topic),
        fresh_dir(spark, "arrivals-boards"), fresh_dir(spark, "arrivals-changes-checkpoint"))
    return changelog.read_changes(spark, topic)


def stream_arrivals_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival prediction once, from the first poll that held it."""
    return arrival_streams.run_first_seen(landed_stream(spark, tables_dir, "arrival_polls"),
                                          fresh_dir(spark, "first-seen"), fresh_dir(spark, "first-seen-checkpoint"))


def stream_vehicle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of polls that saw each vehicle, split at gaps over five minutes."""
    return arrival_streams.run_vehicle_sessions(landed_stream(spark, tables_dir, "arrival_polls"),
                                                fresh_dir(spark, "vehicle-sessions"),
                                                fresh_dir(spark, "vehicle-sessions-checkpoint"))


def stream_line_delay_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and delayed reports per line and hourly window, updated as rows land."""
    return report_streams.run_line_delay_windows(landed_stream(spark, tables_dir, "line_status_raw"),
                                                 fresh_dir(spark, "delay-windows"),
                                                 fresh_dir(spark, "delay-windows-checkpoint"))


def stream_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert each time a line goes from good service to a delay, in id order."""
    return report_streams.run_delay_alerts(landed_stream(spark, tables_dir, "line_status_raw"),
                                           fresh_dir(spark, "delay-alerts"),
                                           fresh_dir(spark, "delay-alerts-checkpoint"))


def stream_csv_files_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed status CSV files loaded as they arrive into a new curated table."""
    target = fresh_name("status_from_csv")
    return report_streams.csv_files_to_curated(
        landed_stream(spark, tables_dir, "status_csv_files"), target, fresh_dir(spark, "csv-to-curated"),
        fresh_dir(spark, "csv-to-curated-checkpoint"), target_path=fresh_dir(spark, "status-from-csv"))
