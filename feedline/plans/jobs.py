"""Re-runnable load jobs: incremental, full refresh, append, backfill, database sync.

Every job materialises its batch once, in a staging folder under the shared
work root (``work_dir``), before any write to a sink. Writes then read the
staged rows, so two sinks receive identical rows, a job whose source is its
own target cannot see its own output, and a lost executor cannot make a
retried write differ from the first attempt. ``work_dir`` is a new folder
for each run of a batch job; resumable jobs (backfill, streaming loads) keep
their progress in the ``work_dir`` they are given again. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators import changes, cleaning, ids
from feedline.operators.cleaning import JUNK_TIMEDETAILS, REPORT_KEYS
from feedline.sources import files, tables
from feedline.sources.jdbc import TableStore
from feedline.sources.storage import completed_outputs, fresh_dir, new_attempt, path_exists

CURATED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(k, T.StringType()) for k in REPORT_KEYS]
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None, col: str = "ingestion_timestamp") -> DataFrame:
    """Add one load time for the whole batch: ``at`` if given, else the query's start time."""
    value: Column = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(col, value)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (Parquet) and return the stored rows."""
    return files.write_and_read_parquet(df, path)


def stage_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Rows of ``make()`` as stored by the first complete attempt under ``folder``."""
    done = completed_outputs(spark, f"{folder}/attempt=*")
    return spark.read.parquet(done[0]) if done else stage(make(), new_attempt(folder))


def _write_target(staged: DataFrame, target: str, target_path: str | None, overwrite: bool = False) -> None:
    spark = staged.sparkSession
    if tables.table_exists(spark, target):
        (tables.insert_overwrite if overwrite else tables.insert_append)(staged, target)
    else:
        tables.save_table(staged, target, path=target_path)


# ------------------------------------------------------------------ incremental

def new_curated_rows(source: DataFrame, target: DataFrame | None, keys: Sequence[str] = REPORT_KEYS,
                     junk: Sequence[str] = JUNK_TIMEDETAILS, at: dt.datetime | None = None) -> DataFrame:
    """Clean reports of ``source`` that ``target`` lacks, numbered on from its highest id.

    ``target=None`` stands for a missing table. Ids are dense, in ascending
    key order (NULLs first, binary string order). With fewer ``keys`` than a report has
    columns, the row with the smallest other columns stands for its key.
    """
    rows = cleaning.clean_rows(source, junk)
    others = [c for c in REPORT_KEYS if c not in keys]
    if others:
        new = changes.dedupe(changes.anti_join_new(rows, target, keys), keys, order_by=others)
    else:
        new = changes.distinct_absent(rows, target, keys)
    start = changes.high_water_mark_value(target)
    numbered = ids.assign_dense_ids(new, list(keys), start_after=start)
    return stamp_ingestion(numbered, at).select(*CURATED_COLUMNS)


def incremental_load(source: DataFrame, target: str, work_dir: str, keys: Sequence[str] = REPORT_KEYS,
                     junk: Sequence[str] = JUNK_TIMEDETAILS, at: dt.datetime | None = None,
                     target_path: str | None = None) -> DataFrame:
    """Append to ``target`` only the clean reports it does not hold yet; return them.

    A missing target counts as empty and is created (at ``target_path``) on
    the first load. A second run appends nothing. Assumes one writer per
    target between reading its highest id and appending.
    """
    spark = source.sparkSession
    existing = spark.table(target) if tables.table_exists(spark, target) else None
    staged = stage(new_curated_rows(source, existing, keys, junk, at), f"{work_dir}/batch")
    _write_target(staged, target, target_path)
    return staged


def load_round(part: DataFrame, target: str, round_dir: str, keys: Sequence[str] = REPORT_KEYS,
               junk: Sequence[str] = JUNK_TIMEDETAILS, at: dt.datetime | None = None,
               target_path: str | None = None) -> None:
    """One resumable incremental load of ``part`` into ``target``, staged under ``round_dir``.

    Each attempt stages its batch in a new folder; a ``done`` marker records
    the attempt whose rows the round appended. A round already marked done
    is skipped. A round with a completely staged attempt but no marker
    (stopped between staging and marking) is finished from that attempt,
    appending only rows the target still lacks. So re-running a round never
    appends a row twice, never loses its batch, and never deletes anything.
    """
    spark = part.sparkSession
    done_dir = f"{round_dir}/done"
    if path_exists(spark, done_dir):
        return
    staged_before = completed_outputs(spark, f"{round_dir}/attempt=*")
    if staged_before:
        attempt = staged_before[0]
        staged = spark.read.parquet(attempt)
        existing = spark.table(target) if tables.table_exists(spark, target) else None
        _write_target(changes.anti_join_new(staged, existing, keys), target, target_path)
    else:
        attempt = new_attempt(round_dir)
        existing = spark.table(target) if tables.table_exists(spark, target) else None
        staged = stage(new_curated_rows(part, existing, keys, junk, at), attempt)
        _write_target(staged, target, target_path)
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("errorifexists").parquet(done_dir)


def batched_backfill(source: DataFrame, target: str, work_dir: str, batch_size: int,
                     id_col: str = "id", keys: Sequence[str] = REPORT_KEYS,
                     junk: Sequence[str] = JUNK_TIMEDETAILS, at: dt.datetime | None = None,
                     target_path: str | None = None) -> DataFrame:
    """Run :func:`incremental_load` over successive ``id_col`` ranges of ``batch_size`` ids.

    Each round appends to the target before the next reads it, so ids run
    on from round to round. Progress is kept under ``work_dir``: running
    again with the same ``work_dir`` after a stop resumes from the last
    completed round (see :func:`load_round`). Returns every row appended over
    all rounds.
    """
    spark = source.sparkSession
    bounds = source.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], CURATED_SCHEMA)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    rounds = (hi - lo) // batch_size + 1
    for k in range(rounds):
        start = lo + k * batch_size
        part = source.filter((F.col(id_col) >= start) & (F.col(id_col) < start + batch_size))
        load_round(part, target, f"{work_dir}/rounds/{k}", keys, junk, at, target_path)
    return appended_rows(spark, f"{work_dir}/rounds")


def appended_rows(spark: SparkSession, rounds_dir: str) -> DataFrame:
    """All rows appended by the completed rounds under ``rounds_dir``.

    Reads each round's recorded attempt; the list of attempts has one entry
    per round, so only that small list passes through the driver.
    """
    if not path_exists(spark, f"{rounds_dir}/*/done"):
        return spark.createDataFrame([], CURATED_SCHEMA)
    attempts = [r.attempt for r in spark.read.parquet(f"{rounds_dir}/*/done").select("attempt").collect()]
    return spark.read.schema(CURATED_SCHEMA).parquet(*attempts)


# ------------------------------------------------------------- refresh, append

def full_refresh(source: DataFrame, target: str, work_dir: str, junk: Sequence[str] = JUNK_TIMEDETAILS,
                 at: dt.datetime | None = None, target_path: str | None = None) -> DataFrame:
    """Rebuild ``target`` from every landed row with a route and a non-junk time.

    No quote stripping and no deduplication. ``record_id`` is a fresh unique
    64-bit id. The target's rows are replaced and its definition kept (it is
    created when missing). Returns the target's new content.
    """
    kept = cleaning.drop_denylisted(cleaning.require_not_null(source, ["route"]), "timedetails", junk)
    batch = stamp_ingestion(ids.assign_unique_ids(kept, "record_id"), at)
    staged = stage(batch, f"{work_dir}/batch")
    _write_target(staged, target, target_path, overwrite=True)
    return staged


def append_load(source: DataFrame, target: str, work_dir: str, at: dt.datetime | None = None,
                target_path: str | None = None) -> DataFrame:
    """Append every landed row with a route under new ids above the target's highest id.

    Only ``route`` loses its quote runs; junk and repeats are kept. Running
    twice appends the same rows again under new ids. Returns the appended rows.
    """
    spark = source.sparkSession
    existing = spark.table(target) if tables.table_exists(spark, target) else None
    routed = cleaning.require_not_null(cleaning.strip_quotes(source, ["route"]), ["route"])
    start = changes.high_water_mark_value(existing)
    batch = stamp_ingestion(ids.continue_unique_ids(routed.select(*REPORT_KEYS), start, "record_id"), at)
    staged = stage(batch.select(*CURATED_COLUMNS), f"{work_dir}/batch")
    _write_target(staged, target, target_path)
    return staged


# ---------------------------------------------------------------- database sync

def normalise_sync_rows(source: DataFrame, time_col: str = "Timestamp") -> DataFrame:
    """Strictly parsed report time, and exact 'N/A' / 'NaN' text as NULL."""
    return cleaning.parse_timestamp(cleaning.nullify_sentinels(source), time_col)


def _invalid(time_col: str, header_value: str | None) -> Column:
    held = F.col(time_col)
    return held.isNull() | (held.cast("string") == F.lit(header_value or time_col))


def purge_invalid(store: TableStore, spark: SparkSession, work_dir: str, time_col: str = "Timestamp",
                  header_value: str | None = None) -> bool:
    """Remove rows without a report time from ``store``; True if it was rewritten.

    A NULL ``time_col`` is invalid, and so is header text in a text column:
    ``header_value``, by default the column's own name. The table is rewritten only when
    it holds invalid rows, and only from kept rows first staged durably under
    ``work_dir``. A rewrite that was stopped is done again from the staged rows.
    """
    invalid = _invalid(time_col, header_value)
    staged, done = f"{work_dir}/purge", f"{work_dir}/purged"
    if path_exists(spark, done):
        return False
    current = store.read(spark)
    if not completed_outputs(spark, f"{staged}/attempt=*") and current.filter(invalid).isEmpty():
        return False
    store.overwrite(stage_once(spark, staged, lambda: current.filter(~invalid)))
    stage(spark.range(1), done)
    return True


def sync_to_database(source: DataFrame, store: TableStore, archive: str, work_dir: str,
                     time_col: str = "Timestamp", archive_path: str | None = None) -> DataFrame:
    """Mirror ``source`` into ``store`` by set difference and archive the difference.

    The distinct valid source rows that the mirror lacks (whole rows, NULLs equal) are
    staged before anything is written. Then invalid rows leave the mirror, the
    difference is appended to it (an empty mirror is loaded with all valid rows), and
    the same difference is appended to the ``archive`` catalog table. After a stop at any
    point, a run with the same ``work_dir`` does what is missing and repeats nothing.
    Returns the difference; a later run in a new ``work_dir`` returns none. Assumes one
    writer of the two tables at a time.
    """
    spark = source.sparkSession
    valid = normalise_sync_rows(source, time_col).filter(F.col(time_col).isNotNull())
    resumed = bool(completed_outputs(spark, f"{work_dir}/difference/attempt=*"))

    def held() -> DataFrame:
        return store.read(spark).filter(~_invalid(time_col, None)).select(*valid.columns)

    def sizes() -> DataFrame:
        archived = spark.table(archive).count() if tables.table_exists(spark, archive) else 0
        return held().agg(F.count(F.lit(1)).alias("mirrored"), F.lit(archived).cast("bigint").alias("archived"))

    before = stage_once(spark, f"{work_dir}/before", sizes).first()
    diff = stage_once(spark, f"{work_dir}/difference", lambda: changes.except_rows(valid, held()))
    if path_exists(spark, f"{work_dir}/done"):
        return diff
    purge_invalid(store, spark, work_dir, time_col)
    if before["mirrored"] == 0:
        store.overwrite(stage_once(spark, f"{work_dir}/full", lambda: valid))
    else:
        rest = stage(changes.except_rows(diff, held()), new_attempt(f"{work_dir}/rest")) if resumed else diff
        if not rest.isEmpty():
            store.append(rest)
    archived = spark.table(archive).count() if tables.table_exists(spark, archive) else 0
    if archived == before["archived"] and not diff.isEmpty():
        tables.save_table(diff, archive, path=archive_path)
    stage(spark.range(1), f"{work_dir}/done")
    return diff


def repair_mirror(source: DataFrame, store: TableStore, work_dir: str, time_col: str = "Timestamp") -> DataFrame:
    """Make ``store`` hold each distinct valid source row exactly once, and nothing else.

    Returned are the changes: one row for each distinct row whose number of copies changes, with ``action``
    (``insert`` or ``delete``) and ``copies``. Rows are equal if all columns are, NULLs included. The wanted
    rows and the changes are staged before the mirror is written. If rows only have to come, they are
    appended; if any have to go, the mirror is rewritten from the staged rows. After a stop at any point, a run with the same
    ``work_dir`` rewrites the mirror and returns the same changes; a run in a new one finds none.
    """
    spark = source.sparkSession
    resumed = bool(completed_outputs(spark, f"{work_dir}/changes/attempt=*"))

    def wanted_rows() -> DataFrame:
        return normalise_sync_rows(source, time_col).filter(F.col(time_col).isNotNull()).distinct()

    wanted = stage_once(spark, f"{work_dir}/wanted", wanted_rows)
    changed = stage_once(spark, f"{work_dir}/changes", lambda: changes.copy_changes(wanted, store.read(spark)))
    if path_exists(spark, f"{work_dir}/done"):
        return changed
    if resumed or not changed.filter("action = 'delete'").isEmpty():
        store.overwrite(wanted)
    elif not changed.isEmpty():
        store.append(changed.select(*wanted.columns))
    stage(spark.range(1), f"{work_dir}/done")
    return changed


# ------------------------------------------------------------------ nightly run

def nightly_run(landed: DataFrame, curated: str, store: TableStore, archive: str, work_dir: str,
                curated_path: str | None = None, archive_path: str | None = None) -> DataFrame:
    """Load new reports into ``curated``, mirror that table into ``store``, and report on each stage.

    The report has ``stage`` and ``row_count``: rows ``landed``, ``rejected`` by cleaning, ``repeated`` among the clean ones,
    ``known`` to the curated table and ``loaded`` into it; then rows ``purged`` from the mirror, curated rows that
    are ``undated`` and stay out of it, and rows ``mirrored``. After a stop at any point, a run with the same
    ``work_dir`` does what is missing and gives the same report.
    """
    spark = landed.sparkSession
    load_round(landed, curated, f"{work_dir}/load/1", target_path=curated_path)
    loaded = appended_rows(spark, f"{work_dir}/load").count()
    reports = spark.table(curated).select(F.col("timedetails").alias("Timestamp"), *[k for k in REPORT_KEYS if k != "timedetails"])

    def invalid_rows() -> DataFrame:
        return store.read(spark).agg(F.count_if(_invalid("Timestamp", None)).alias("purged"), F.count_if(~_invalid("Timestamp", None)).alias("held"))

    before = stage_once(spark, f"{work_dir}/mirror-before", invalid_rows).first()
    missing = sync_to_database(reports, store, archive, f"{work_dir}/sync", archive_path=archive_path)
    dated = normalise_sync_rows(reports).agg(
        F.count_if(F.col("Timestamp").isNull()).alias("undated"), F.count("Timestamp").alias("dated")).first()
    clean = cleaning.clean_rows(landed).groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()
    total = landed.count()
    counts = {"landed": total, "rejected": total - clean["rows"], "repeated": clean["rows"] - clean["distinct"],
              "known": clean["distinct"] - loaded, "loaded": loaded, "purged": before["purged"], "undated": dated["undated"],
              "mirrored": missing.count() if before["held"] else dated["dated"]}
    return spark.createDataFrame(list(counts.items()), "stage string, row_count bigint")


# -------------------------------------------------------------- format convert

def convert_formats(spark: SparkSession, csv_path: str, out_dir: str, formats: Sequence[str],
                    schema: T.StructType, mode: str = "errorifexists") -> DataFrame:
    """Write a header CSV in each format, read each back, and count losses.

    One row per written format: ``rows_read`` and the multiset differences
    ``missing_rows`` (CSV rows not read back) and ``extra_rows``. A format
    whose connector is missing has no row; :func:`convert_report` also
    returns the reason. With ``mode="overwrite"`` earlier output in ``out_dir`` is replaced.
    """
    return convert_report(spark, csv_path, out_dir, formats, schema, mode)[0]


def convert_report(spark: SparkSession, csv_path: str, out_dir: str, formats: Sequence[str],
                   schema: T.StructType, mode: str = "errorifexists") -> tuple[DataFrame, dict[str, str]]:
    """As :func:`convert_formats`, also returning ``{format: reason}`` for skipped formats.

    Every copy is summed up by its number of rows and the sums of their SHA-256 digests, which
    needs no shuffle of rows. Only copies whose sums differ from those of the CSV rows are compared row by row.
    """
    source = stage(files.scan_csv(spark, csv_path, schema), fresh_dir(spark, "csv-rows"))
    copies, skipped = {}, {}
    for fmt in formats:
        try:
            copies[fmt] = files.round_trip(source, fmt, f"{out_dir}/{fmt}", mode=mode)
        except files.ConnectorMissing as exc:
            skipped[fmt] = str(exc)
    cols = [f.name for f in schema.fields]
    sums = _digest_sums({"csv": source, **copies}, cols) if copies else {}
    same = [fmt for fmt in copies if sums.get(fmt) == sums.get("csv")]
    columns = "format string, rows_read bigint, missing_rows bigint, extra_rows bigint"
    report = spark.createDataFrame([(fmt, sums[fmt][0] if fmt in sums else 0, 0, 0) for fmt in same], columns)
    changed = {fmt: back for fmt, back in copies.items() if fmt not in same}
    return report.unionByName(_row_losses(source, changed, cols)) if changed else report, skipped


def _digest_sums(copies: dict[str, DataFrame], cols: Sequence[str]) -> dict[str, tuple]:
    """Per copy with rows: their number and the sums of three 60-bit parts of each row's digest."""
    digest = F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("_copy"), digest.alias("_d")) for name, df in copies.items()])
    parts = [F.sum(F.conv(F.substring("_d", at, 15), 16, 10).cast("decimal(20,0)")) for at in (1, 16, 31)]
    return {name: tuple(sums) for name, *sums in rows.groupBy("_copy").agg(F.count(F.lit(1)), *parts).collect()}


def _row_losses(source: DataFrame, copies: dict[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Multiset differences between ``source`` and each copy.

    All rows are tagged and grouped on all columns in a single aggregation (NULLs equal), giving
    each distinct row's count per copy; the differences follow from those counts.
    """
    tagged = source.select(*cols, F.lit("csv").alias("_copy"))
    for fmt, back in copies.items():
        tagged = tagged.unionByName(back.select(*cols, F.lit(fmt).alias("_copy")))
    per_row = tagged.groupBy(*cols).agg(
        *[F.count_if(F.col("_copy") == name).alias(f"n_{name}") for name in ["csv", *copies]])
    per_format = per_row.agg(*[
        expr
        for fmt in copies
        for expr in (
            F.sum(f"n_{fmt}").alias(f"read_{fmt}"),
            F.sum(F.greatest(F.col("n_csv") - F.col(f"n_{fmt}"), F.lit(0))).alias(f"missing_{fmt}"),
            F.sum(F.greatest(F.col(f"n_{fmt}") - F.col("n_csv"), F.lit(0))).alias(f"extra_{fmt}"),
        )
    ])
    rows = ", ".join(f"'{fmt}', `read_{fmt}`, `missing_{fmt}`, `extra_{fmt}`" for fmt in copies)
    report = per_format.selectExpr(f"stack({len(copies)}, {rows}) AS (format, rows_read, missing_rows, extra_rows)")
    return report.select("format", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c)
                                     for c in ("rows_read", "missing_rows", "extra_rows")])
