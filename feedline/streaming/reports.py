"""Streaming jobs over the landed status feed.

- :func:`line_delay_windows`: hourly event-time windows of distinct reports per line.
- :func:`delay_alerts`: an alert whenever a line goes from good service to a delay,
  in id order, however the rows landed.
- :func:`reports_to_curated` / :func:`csv_files_to_curated`: the incremental load run
  on every micro-batch, surviving restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import text
from feedline.operators import cleaning
from feedline.operators.cleaning import REPORT_KEYS
from feedline.operators.ordered import BLOCK, deal_out, with_range_blocks
from feedline.plans import jobs
from feedline.sources import csv_text, files
from feedline.sources.executor import ship_by_value
from feedline.sources.storage import new_attempt
from feedline.streaming.common import read_all_versions, read_latest_version, run_available, write_version

ship_by_value(__name__)

WINDOW_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("reports", T.LongType()),
    T.StructField("delayed", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("status", T.StringType()),
])

GOOD_SERVICE = text.GOOD_SERVICE
_ROWS_IN_TASK = 1_000_000


# ------------------------------------------------------------- delay windows

def line_delay_windows(raw: DataFrame, window: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Per line and tumbling window of report time: distinct reports and delayed ones.

    Reports are deduplicated across micro-batches before counting, so a report
    landed many times counts once and a late row still updates its window.
    Without ``watermark`` that state keeps every distinct report; with one,
    state older than the watermark is dropped together with later-arriving
    rows for it.
    """
    reports = cleaning.strip_quotes(raw).select(*REPORT_KEYS).withColumn(
        "t", text.parse_report_time("timedetails")
    ).filter(F.col("t").isNotNull() & F.col("line").isNotNull() & F.col("status").isNotNull())
    if watermark:
        reports = reports.withWatermark("t", watermark)
    distinct = reports.dropDuplicates([*REPORT_KEYS, "t"])
    return distinct.groupBy("line", F.window("t", window).alias("w")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(text.is_delayed("status")).alias("delayed"),
    ).select("line", F.col("w.start").alias("window_start"), "reports", "delayed")


def run_line_delay_windows(raw: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run :func:`line_delay_windows` over what has landed; return the current windows.

    In update mode each micro-batch writes only the windows it changed; the
    current value of a window is its newest version.
    """
    windows = line_delay_windows(raw)
    writer = windows.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_version(df, out_root, batch_id))
    run_available(writer, checkpoint)
    return read_latest_version(raw.sparkSession, out_root, WINDOW_SCHEMA, ["line", "window_start"])


# --------------------------------------------------------------- delay alerts

def delay_alerts(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, line, status) at which a line goes from good service, or nothing, to a delay.

    ``rows`` has one row per id, and about ``size`` rows. Each row is compared with its line's previous one
    inside a range of ids; a line's first row in a range is compared with the line's
    last row before that range. So no task needs all rows of a busy line.
    """
    order = F.col("id").asc_nulls_last()
    blocks = max(-(-size // _ROWS_IN_TASK), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocked = with_range_blocks(rows.withColumn("delayed", F.col("status") != GOOD_SERVICE), [order], blocks)
    last = blocked.groupBy("line", BLOCK).agg(F.max_by("delayed", F.struct(F.col("id").isNull(), "id")).alias("last"))
    carry = last.select("line", BLOCK, F.lag("last").over(Window.partitionBy("line").orderBy(BLOCK)).alias("carry"))
    inside = deal_out(blocked, [BLOCK, "line"], size, _ROWS_IN_TASK).withColumn("before", F.lag("delayed").over(Window.partitionBy(BLOCK, "line").orderBy(order)))
    starts = inside.filter(F.col("before").isNull()).join(carry, ["line", BLOCK]).withColumn("before", F.col("carry"))
    compared = inside.filter(F.col("before").isNotNull()).unionByName(starts.drop("carry"))
    return compared.filter(F.col("delayed") & ~F.coalesce("before", F.lit(False))).select("id", "line", "status")


def run_delay_alerts(raw: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Store the rows that have landed under ``out_root``; return the alerts of all rows stored so far.

    A row that lands late, with an id below earlier ones, can add an alert and make a later
    one void, so alerts are worked out anew from the stored rows. Of rows with the same id,
    the one in the earliest micro-batch counts.
    """
    rows = raw.select("id", "line", text.strip_quote_runs("status").alias("status")).filter(
        F.col("line").isNotNull() & F.col("status").isNotNull()
    )
    run_available(rows.writeStream.foreachBatch(lambda df, batch_id: write_version(df, out_root, batch_id)), checkpoint)
    stored = read_all_versions(raw.sparkSession, out_root, ALERT_SCHEMA)
    size = stored.count()
    first = deal_out(stored, ["id"], size, _ROWS_IN_TASK).groupBy("id").agg(F.min(F.struct("batch", "line", "status")).alias("first"))
    return delay_alerts(first.select("id", "first.line", "first.status"), size)


# ---------------------------------------------------------- curated loading

def reports_to_curated(raw: DataFrame, target: str, work_dir: str, checkpoint: str,
                       target_path: str | None = None) -> DataFrame:
    """Append each micro-batch's new clean reports to ``target``; return all rows appended.

    Every micro-batch is one resumable load round (see
    :func:`feedline.plans.jobs.load_round`) keyed by its batch id, so a
    micro-batch replayed after a restart appends nothing twice.
    """
    rounds = f"{work_dir}/rounds"

    def load(batch: DataFrame, batch_id: int) -> None:
        jobs.load_round(batch, target, f"{rounds}/{batch_id}", target_path=target_path)

    run_available(raw.writeStream.foreachBatch(load), checkpoint)
    return jobs.appended_rows(raw.sparkSession, rounds)


# Header of the landed status CSV files and the report column each field loads into.
CSV_HEADER = ("Record_id", "TimeDetails", "Line", "Status", "Reason", "Route", "DelayTime")
CSV_TO_REPORT = {"TimeDetails": "timedetails", "Line": "line", "Status": "status", "Reason": "reason",
                 "DelayTime": "delay_time", "Route": "route"}


def csv_files_to_curated(landed: DataFrame, target: str, work_dir: str, checkpoint: str,
                         header: Sequence[str] = CSV_HEADER, target_path: str | None = None) -> DataFrame:
    """Load landed CSV files, one row per file, into ``target`` as they arrive.

    Each micro-batch parses its files, quarantines records with the wrong
    number of fields under ``work_dir/quarantine``, and runs a resumable load
    round of the rest. Returns the target's content.
    """
    rounds, quarantine = f"{work_dir}/rounds", f"{work_dir}/quarantine"

    def load(batch: DataFrame, batch_id: int) -> None:
        # Parsed once, used by two outputs; the cache only saves work, each
        # output is still written from its own plan if a cached block is lost.
        parsed = csv_text.csv_records(batch, header).persist()
        try:
            good = parsed.filter(F.col("n_fields") == len(header))
            rejected = parsed.filter(F.col("n_fields") != len(header)).select(
                "file_id", "position", "record", F.col("n_fields").alias("fields"))
            files.write_parquet(rejected, new_attempt(f"{quarantine}/batch={batch_id}"))
            named = {name: F.get("fields", i) for i, name in enumerate(header)}
            reports = good.select(*[named[src].alias(dst) for src, dst in CSV_TO_REPORT.items()])
            jobs.load_round(reports, target, f"{rounds}/{batch_id}", target_path=target_path)
        finally:
            parsed.unpersist()

    run_available(landed.writeStream.foreachBatch(load), checkpoint)
    spark: SparkSession = landed.sparkSession
    return spark.table(target) if spark.catalog.tableExists(target) else spark.createDataFrame(
        [], jobs.CURATED_SCHEMA)
