"""Queries over the landed status feed and the curated status table.

Each function takes a session and the folder holding the tables
(``line_status_raw``, ``status_loaded``, ``sync_source``, ``sync_db_rows``,
``line_directory``) and returns a lazy DataFrame. They are thin: the work is
done by the operators in :mod:`feedline.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import text
from feedline.operators import changes, cleaning, ids, messages, ordered, timeline
from feedline.operators.cleaning import REJECTION_RULES, REPORT_KEYS
from feedline.sources import files
from feedline.sources.storage import fresh_dir, read_table, read_table_or_empty

RAW = "line_status_raw"
LOADED = "status_loaded"
SYNC_SOURCE = "sync_source"
SYNC_DB = "sync_db_rows"
DIRECTORY = "line_directory"
RAW_COLUMNS = ("id",) + REPORT_KEYS
LOADED_SCHEMA = "record_id long, " + ", ".join(f"{k} string" for k in REPORT_KEYS) + ", ingestion_timestamp timestamp"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW)


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_or_empty(spark, tables_dir, LOADED, LOADED_SCHEMA)


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parsed_reports(_raw(spark, tables_dir))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parsed_rows(_raw(spark, tables_dir))


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.line_states(_rows(spark, tables_dir))


# ---------------------------------------------------------------- row cleaning

def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with quote runs removed from both ends of the quoted columns."""
    return cleaning.strip_quotes(_raw(spark, tables_dir)).select(*RAW_COLUMNS)


def drop_denylisted_timedetails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose time field is not a known header or DDL junk value."""
    return cleaning.drop_denylisted(_raw(spark, tables_dir), "timedetails").select(*RAW_COLUMNS)


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose time field does not contain its own column name."""
    return cleaning.drop_header_rows(_raw(spark, tables_dir), "timedetails").select(*RAW_COLUMNS)


def drop_blank_timedetails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose time field is neither missing, empty nor only spaces."""
    return cleaning.drop_blank(_raw(spark, tables_dir), "timedetails").select(*RAW_COLUMNS)


def require_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that have a route."""
    return cleaning.require_not_null(_raw(spark, tables_dir), ["route"]).select(*RAW_COLUMNS)


def recode_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with every status but exactly 'Good Service' recoded to 'Delay'."""
    return cleaning.recode_status(_raw(spark, tables_dir)).select(*RAW_COLUMNS)


def parse_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync source rows with the report time parsed strictly (NULL when invalid)."""
    return cleaning.parse_timestamp(read_table(spark, tables_dir, SYNC_SOURCE), "Timestamp")


def nullify_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync source rows with exact 'N/A' and 'NaN' text replaced by NULL."""
    return cleaning.nullify_sentinels(read_table(spark, tables_dir, SYNC_SOURCE))


def cast_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing ids as decimal text and delay text as 32-bit integers."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "id",
        F.col("id").cast("string").alias("id_text"),
        text.to_int32_strict(text.strip_quote_runs("delay_time")).alias("delay"),
    )


def clean_status_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loadable reports of the landing table, not compared to any target."""
    return cleaning.clean_reports(_raw(spark, tables_dir))


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected by each cleaning rule, rows kept, and distinct kept reports.

    One aggregation: conditional counts per rule, and an exact distinct count
    of the kept, recoded report tuples (each value tagged so NULLs count).
    """
    raw = _raw(spark, tables_dir)
    ruled = cleaning.strip_quotes(raw).withColumn("rule", cleaning.rejection_rule())
    labels = list(REJECTION_RULES) + ["kept"]
    rule = F.coalesce(F.col("rule"), F.lit("kept"))
    tuple_ = F.array(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("")) for c in REPORT_KEYS])
    recoded = ruled.withColumn("status", F.when(F.col("rule").isNull(), text.recode_status("status")))
    counts = recoded.agg(
        *[F.count_if(rule == F.lit(label)).alias(label) for label in labels],
        F.count_distinct(F.when(F.col("rule").isNull(), tuple_)).alias("distinct"),
    )
    pairs = ", ".join(f"'{n}', `{n}`" for n in labels + ["distinct"])
    return counts.selectExpr(f"stack({len(labels) + 1}, {pairs}) AS (rule, rows)").select(
        "rule", F.col("rows").cast("bigint")
    )


def quarantine_rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed rows with the first rule they failed, written to a quarantine folder."""
    quarantined = cleaning.quarantine_rejected(_raw(spark, tables_dir))
    return files.write_and_read_parquet(quarantined, fresh_dir(spark, "quarantine"))


# ------------------------------------------------------------- deduplication

def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed row per stored six-column report: the one with the lowest id."""
    return changes.dedupe(_raw(spark, tables_dir), REPORT_KEYS, order_by=["id"]).select(*RAW_COLUMNS)


def dedupe_loaded_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table with repeated reports collapsed to their earliest load."""
    loaded = _loaded(spark, tables_dir)
    return changes.dedupe(loaded, REPORT_KEYS, order_by=["record_id"])


def duplicate_report_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report tuples landed more than once, with row and distinct-id counts."""
    raw = _raw(spark, tables_dir)
    return (
        raw.groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
        .filter(F.col("rows") > 1)
    )


# --------------------------------------------------------- incremental checks

def _new_reports(spark: SparkSession, tables_dir: str, null_safe: bool) -> DataFrame:
    incoming = cleaning.clean_rows(_raw(spark, tables_dir))
    return changes.distinct_absent(incoming, _loaded(spark, tables_dir), REPORT_KEYS, null_safe=null_safe)


def anti_join_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports the curated table does not hold yet, NULLs equal."""
    return _new_reports(spark, tables_dir, null_safe=True)


def anti_join_plain_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports not matched under plain SQL equality (any NULL part looks new)."""
    return _new_reports(spark, tables_dir, null_safe=False)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest record id of the curated table, 0 when it is empty."""
    return changes.high_water_mark(_loaded(spark, tables_dir), "record_id", "max_record_id")


def assign_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New reports numbered on from the curated table's highest id, in key order."""
    new = _new_reports(spark, tables_dir, null_safe=True)
    start = changes.high_water_mark_value(_loaded(spark, tables_dir))
    return ids.assign_dense_ids(new, REPORT_KEYS, start_after=start)


def assign_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with a unique 64-bit id assigned without coordination."""
    return ids.assign_unique_ids(_raw(spark, tables_dir).select(*RAW_COLUMNS), "uid")


def continue_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with a unique id above the curated table's highest id."""
    start = changes.high_water_mark_value(_loaded(spark, tables_dir))
    return ids.continue_unique_ids(_raw(spark, tables_dir).select(*RAW_COLUMNS), start, "record_id")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` curated rows by record id, then the other columns, NULLs first."""
    loaded = _loaded(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in loaded.columns]
    return loaded.orderBy(*order).limit(n)


def encode_shard_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows as records of a sharded stream: the id as key, five fields as JSON text."""
    fields = {"Record_id": "record_id", "TimeDetails": "timedetails", "Line": "line", "Status": "status", "Reason": "reason"}
    return messages.encode_shard_records(_loaded(spark, tables_dir), "record_id", fields)


# ---------------------------------------------------------------- sync checks

def _normalised_sync_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_table(spark, tables_dir, SYNC_SOURCE)
    return cleaning.parse_timestamp(cleaning.nullify_sentinels(src), "Timestamp")


def except_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised source rows that the database mirror does not hold."""
    return changes.except_rows(_normalised_sync_source(spark, tables_dir), read_table(spark, tables_dir, SYNC_DB))


def load_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts on both sides of the sync and whether to load all, append or do nothing."""
    source = _normalised_sync_source(spark, tables_dir).filter(F.col("Timestamp").isNotNull())
    target = read_table(spark, tables_dir, SYNC_DB).filter(F.col("Timestamp").isNotNull())
    return changes.load_decision(source, target.select(*source.columns))


# ------------------------------------------------------------------ analytics

def line_daily_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and day: reports, delayed, good and the delayed share."""
    return timeline.daily_summary(_reports(spark, tables_dir))


def line_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: count, mean and maximum of reported delay minutes."""
    return timeline.delay_stats(_reports(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every switch of a line between good service and delay, in report-time order."""
    return timeline.transitions(_states(spark, tables_dir))


def delay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive report times in which a line was delayed."""
    return timeline.delay_episodes(_states(spark, tables_dir))


def latest_status_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reported state of every line."""
    return timeline.latest_state(_rows(spark, tables_dir))


def line_status_snapshot_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's state at each full hour, as a regular grid for dashboards."""
    return timeline.hourly_snapshots(_states(spark, tables_dir))


def hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and hour of day, the share of report times in the delayed state."""
    return timeline.hourly_profile(_states(spark, tables_dir))


def least_reliable_lines_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` lines with the largest share of report times in the delayed state."""
    per_line = timeline.line_reliability(_states(spark, tables_dir))
    order = [F.col("delayed_share").desc(), F.col("times").desc(), F.col("line").asc()]
    return timeline.top_k(per_line, k, order).select("rank", "line", "times", "delayed_share")


def reason_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed reports per line by the cause named in the disruption text."""
    return timeline.reason_causes(_reports(spark, tables_dir))


def approx_delay_quantiles_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay minutes per line."""
    return timeline.delay_quantiles(_reports(spark, tables_dir))


def approx_distinct_reports_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stored report tuples per line (HyperLogLog++, 1% error)."""
    raw = _raw(spark, tables_dir)
    # Tag each value so NULL, empty text and the column position stay distinct.
    tuple_ = F.array(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("")) for c in REPORT_KEYS])
    return raw.groupBy("line").agg(F.approx_count_distinct(tuple_, 0.01).alias("tuples"))


def late_landing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose report time is over a day older than one landed before them."""
    raw = _raw(spark, tables_dir)
    timed = (
        raw.select("id", text.parse_report_time(text.strip_quote_runs("timedetails")).alias("t"))
        .filter(F.col("t").isNotNull())
        .dropDuplicates(["id"])
    )
    with_prior = ordered.prior_max(timed, "id", "t", "prior")
    lag = _minutes_between(F.col("t"), F.col("prior"))
    return with_prior.withColumn("lag_minutes", lag).filter(F.col("lag_minutes") > 24 * 60).select(
        "id", "t", "lag_minutes"
    )


def _minutes_between(start, end):
    """Whole minutes from ``start`` to ``end`` (zone-less timestamps), time-zone free."""
    def minute_of_epoch(ts):
        days = F.unix_date(F.to_date(ts)).cast("bigint")
        return days * 1440 + F.hour(ts) * 60 + F.minute(ts)

    whole = minute_of_epoch(end) - minute_of_epoch(start)
    seconds = F.second(end) - F.second(start)
    return (whole + F.floor(seconds / 60)).cast("bigint")


def loaded_vs_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, cleaned landed reports against the curated table's distinct content.

    Both sides are tagged and grouped on the six key columns in one
    aggregation (NULLs equal), which needs no join.
    """
    source = cleaning.clean_reports(_raw(spark, tables_dir)).select(
        *REPORT_KEYS, F.lit(1).alias("s"), F.lit(0).alias("l"))
    loaded = _loaded(spark, tables_dir).select(*REPORT_KEYS, F.lit(0).alias("s"), F.lit(1).alias("l"))
    tuples = source.unionByName(loaded).groupBy(*REPORT_KEYS).agg(F.max("s").alias("s"), F.max("l").alias("l"))
    per_line = tuples.groupBy("line").agg(
        F.sum("s").cast("bigint").alias("source"),
        F.sum("l").cast("bigint").alias("loaded"),
        F.sum(F.col("s") * F.col("l")).cast("bigint").alias("both"),
    )
    return per_line.select(
        "line", "source", "loaded", "both",
        (F.col("source") - F.col("both")).alias("only_source"),
        (F.col("loaded") - F.col("both")).alias("only_loaded"),
    )


def disruption_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed reports per line and the location their disruption notice names."""
    return timeline.disruption_locations(_reports(spark, tables_dir))


def simultaneous_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, for how many minutes how many lines were delayed at once."""
    return timeline.simultaneous_delays(_states(spark, tables_dir))
