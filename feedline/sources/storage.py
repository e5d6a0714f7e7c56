"""Where jobs put intermediate data, and how tables of a run are read.

Intermediate results that must survive the loss of an executor are written
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
to a machine-local temporary folder. When a session names no checkpoint
folder, the SQL warehouse folder is used instead, which on a cluster is the
shared catalog location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "feedline-work"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes intermediate data."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = f"{warehouse.rstrip('/')}/{_WORK_SUBDIR}"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new catalog table name for one run of a job."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, honouring the session's setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable checkpoint folder.

    Used where a later step must see exactly the same rows as an earlier one
    (sampled range bounds, ids, batches written to their own source), so a
    recomputation after a lost executor cannot change the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """As :func:`read_table`; a table that does not exist yet is empty, with the given schema."""
    if path_exists(spark, f"{tables_dir.rstrip('/')}/{name}.parquet"):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in the session's file systems (nothing is read)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def completed_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold committed output files.

    A Spark write publishes its files only when the job commits (until then
    they sit in a hidden ``_temporary`` folder, which listings skip), and an
    empty result still commits one file, so a folder with visible files is a
    completed write.
    """
    from pyspark.errors import AnalysisException

    try:
        found = spark.read.format("text").load(pattern.rstrip("/")).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return sorted({f.rsplit("/", 1)[0] for f in found})


def new_attempt(parent: str) -> str:
    """A new, unused folder under ``parent`` for one attempt at writing an output."""
    return f"{parent.rstrip('/')}/attempt=a{uuid.uuid4().hex[:16]}"
