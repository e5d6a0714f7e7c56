"""File formats: readers, writers and lossless round trips.

Writers never remove existing data on their own: by default they fail if the
target path exists, and replace it only when the caller passes
``mode="overwrite"`` (or adds to it with ``mode="append"``). Text formats are written and
read with one set of options that keeps every value intact: a header line,
NULL written as a marker distinct from the empty string (which is quoted),
no trimming of leading or trailing white space, doubled-quote escaping, and
multi-line parsing on read so values holding newlines survive. Reading back
always uses a known schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Written for NULL so that it stays apart from the empty string, which the
# writer quotes. A value equal to this marker would read back as NULL.
NULL_MARKER = "\u0000"

LOSSLESS_TEXT_OPTIONS = {
    "header": True,
    "nullValue": NULL_MARKER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FORMATS = ("parquet", "orc", "json", "tsv", "csv", "delta")


class ConnectorMissing(RuntimeError):
    """A format needs a connector that is not on the session's classpath."""


# ------------------------------------------------------------------- readers

def scan_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read header CSV. Without ``schema`` every column is a string (no inference).

    ``multi_line`` parses quoted values that hold newlines; such files cannot
    be split across tasks, so pass ``False`` for large single-line files.
    """
    reader = spark.read.options(**LOSSLESS_TEXT_OPTIONS, multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_tsv(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read tab-separated text with a header line, as :func:`scan_csv`."""
    reader = spark.read.options(**LOSSLESS_TEXT_OPTIONS, sep="\t", multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC with its stored schema."""
    return spark.read.orc(path)


def scan_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON Lines; with ``schema`` no inference runs and column order is kept."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_delta(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a Delta table (needs the Delta connector)."""
    try:
        return spark.read.format("delta").load(path)
    except AnalysisException as exc:
        raise _delta_missing(exc) from exc


# ------------------------------------------------------------------- writers

def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as ORC at ``path``."""
    df.write.mode(mode).orc(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON Lines at ``path``; NULL fields are omitted."""
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV at ``path``, keeping values intact."""
    df.write.mode(mode).options(**LOSSLESS_TEXT_OPTIONS).csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated text with a header line at ``path``."""
    df.write.mode(mode).options(**LOSSLESS_TEXT_OPTIONS, sep="\t").csv(path)


def write_delta(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Delta table at ``path`` (needs the Delta connector).

    Fails with :class:`ConnectorMissing` without writing anything else.
    """
    try:
        df.write.format("delta").mode(mode).save(path)
    except Exception as exc:
        if _is_missing_source(exc):
            raise _delta_missing(exc) from exc
        raise


def _is_missing_source(exc: Exception) -> bool:
    msg = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in msg or "Failed to find data source" in msg


def _delta_missing(exc: Exception) -> ConnectorMissing:
    return ConnectorMissing(
        "The Delta format needs the Delta Lake connector on the session's classpath "
        f"(for example via spark.jars.packages); nothing was written. Cause: {str(exc).splitlines()[0]}"
    )


# -------------------------------------------------------------- round trips

def write_format(df: DataFrame, fmt: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` in ``fmt`` at ``path``."""
    writers = {"parquet": write_parquet, "orc": write_orc, "json": write_json,
               "tsv": write_tsv, "csv": write_csv, "delta": write_delta}
    writers[fmt](df, path, mode)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` in ``fmt`` back with the known ``schema`` and column order."""
    if fmt == "parquet":
        df = scan_parquet(spark, path)
    elif fmt == "orc":
        df = scan_orc(spark, path)
    elif fmt == "json":
        df = scan_json(spark, path, schema)
    elif fmt == "tsv":
        df = scan_tsv(spark, path, schema)
    elif fmt == "csv":
        df = scan_csv(spark, path, schema)
    elif fmt == "delta":
        df = scan_delta(spark, path)
    else:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def round_trip(df: DataFrame, fmt: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as ``fmt`` to ``path`` and read it back with ``df``'s schema.

    Pass ``mode="overwrite"`` to replace an earlier round trip at ``path``.
    """
    write_format(df, fmt, path, mode)
    return read_format(df.sparkSession, fmt, path, df.schema)


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Persist ``df`` as Parquet at a new ``path`` and return the stored rows."""
    write_parquet(df, path)
    return scan_parquet(df.sparkSession, path)
