"""Parsing CSV files that arrive as text values (one row per landed file).

Records and fields are cut with regular expressions evaluated by Spark, so
files are parsed in parallel, one task per group of files, without Python.
Quoted fields may hold commas, doubled quotes and newlines, and a quote inside an
unquoted field is plain text; lines end in LF or CRLF (the CR belongs to no value); a leading byte-order mark is dropped;
header lines, wherever they appear, are not records. A declared header gives
the schema: every field is text, an empty unquoted field is NULL, and
records with another number of fields are set aside, not guessed at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: quoted from its first character on (doubled inner quotes, may span lines), or plain text.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|[^,\r\n]*+)'
# One record: fields separated by commas, up to the end of its line.
_RECORD = _FIELD + r"(?:," + _FIELD + r")*+"

BOM = "\ufeff"


def records_of(content: str | Column) -> Column:
    """The non-empty records of a CSV text, in file order, as raw text."""
    col = F.col(content) if isinstance(content, str) else content
    body = F.regexp_replace(col, "^" + BOM, "")
    found = F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0))
    return F.filter(found, lambda r: r != F.lit(""))


def raw_fields_of(record: str | Column) -> Column:
    """The fields of one record as written (quotes still on quoted fields), empty ones included."""
    col = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(f",({_FIELD})"), F.lit(1))


def field_value(raw: Column) -> Column:
    """A written field's value: unquoted and un-doubled; empty unquoted is NULL.

    Quotes count only around the whole field; anywhere else they are part of the text.
    """
    inner = F.regexp_replace(F.substr(raw, F.lit(2), F.length(raw) - F.lit(2)), '""', '"')
    quoted = (F.length(raw) > 1) & raw.startswith('"') & raw.endswith('"')
    return F.when(quoted, inner).when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)


def csv_records(files: DataFrame, header: Sequence[str], content: str = "content",
                keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Every data record of every file, header lines excluded.

    Columns: the ``keep`` columns, ``position`` (place among its file's records, from 1),
    ``record`` (raw text), ``fields`` (values, unquoted; NULL for an empty
    unquoted field) and ``n_fields``.
    """
    names = ",".join(f'"?\\Q{name}\\E"?' for name in header)
    data = F.filter(records_of(content), lambda r: ~r.rlike(f"^{names}\\z"))
    exploded = files.select(*keep, F.posexplode(data).alias("_at", "record"))
    raw = exploded.withColumn("_raw", raw_fields_of("record"))
    return raw.select(
        *keep, (F.col("_at") + 1).cast("long").alias("position"), "record",
        F.transform("_raw", field_value).alias("fields"),
        F.size("_raw").alias("n_fields"),
    )


def parse_csv_files(files: DataFrame, header: Sequence[str], content: str = "content",
                    keep: Sequence[str] = ("file_id",)) -> tuple[DataFrame, DataFrame]:
    """Split landed CSV files into records of the declared header and rejected records.

    Returns ``(records, rejected)``. ``records`` has the ``keep`` columns and
    one text column per header name, for every data record with exactly
    ``len(header)`` fields. ``rejected`` has the ``keep`` columns, the
    record's position in its file, its text and its field count.
    """
    return split_by_shape(csv_records(files, header, content, keep), header, keep)


def split_by_shape(recs: DataFrame, header: Sequence[str],
                   keep: Sequence[str] = ("file_id",)) -> tuple[DataFrame, DataFrame]:
    """Split :func:`csv_records` output into records of the header's shape and the rest."""
    header = list(header)
    good = recs.filter(F.col("n_fields") == len(header))
    records = good.select(*keep, *[F.get("fields", i).alias(name) for i, name in enumerate(header)])
    rejected = recs.filter(F.col("n_fields") != len(header)).select(
        *keep, "position", "record", F.col("n_fields").alias("fields"))
    return records, rejected


def rejected_per_file(rejected: DataFrame, key: str = "file_id") -> DataFrame:
    """Number of rejected records per file."""
    return rejected.groupBy(key).agg(F.count(F.lit(1)).alias("rejected_records"))
