"""Row-level cleaning of landed status reports.

All operators are ``DataFrame -> DataFrame`` functions made of projections
and filters only, so they chain with ``df.transform``, run without a shuffle
inside one code-generated stage, push their predicates towards the scan, and
work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import text

# The six text columns that identify a status report.
REPORT_KEYS = ("timedetails", "line", "status", "reason", "delay_time", "route")

# Columns whose values arrive wrapped in quote runs; ``line`` is never altered.
QUOTED_COLUMNS = ("timedetails", "status", "reason", "delay_time", "route")

# Header names and table-definition fragments that were pasted into the time
# field of the landing table. Matched exactly: one value ends in a space and
# one in a newline.
JUNK_TIMEDETAILS = (
    "timedetails",
    "timedetails String",
    "line String",
    "status String",
    "reason String",
    "delay_time String",
    "route String",
    "id int",
    "ROW FORMAT DELIMITED",
    "STORED AS TEXTFILE",
    "FIELD TERMINATED BY ",
    "LINES TERMINATED BY \n",
    "LOCATION /landing/feed/line_status",
    "CREATE EXTERNAL TABLE default.line_status_landing (",
)

# Missing-value markers written by the upstream exporter.
SENTINELS = ("N/A", "NaN")

# Rejection rules of the report cleaning, in the order they are checked.
REJECTION_RULES = ("null_route", "null_time", "blank_time", "header", "junk")


def strip_quotes(df: DataFrame, cols: Iterable[str] = QUOTED_COLUMNS) -> DataFrame:
    """Remove quote runs from both ends of ``cols``; every other column passes."""
    return df.withColumns({c: text.strip_quote_runs(c) for c in cols})


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``. Empty strings stay."""
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def drop_denylisted(df: DataFrame, col: str = "timedetails",
                    values: Sequence[str] = JUNK_TIMEDETAILS) -> DataFrame:
    """Keep rows whose ``col`` is not NULL and not exactly one of ``values``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def drop_header_rows(df: DataFrame, col: str = "timedetails", token: str | None = None) -> DataFrame:
    """Drop rows whose ``col`` contains ``token`` (default: the column name), any case.

    NULL values are dropped too.
    """
    return df.filter(~text.contains_ignore_case(col, token or col))


def drop_blank(df: DataFrame, col: str = "timedetails") -> DataFrame:
    """Drop rows whose ``col`` is NULL, empty or only spaces; tabs are kept."""
    return df.filter(~text.is_blank(col))


def recode_status(df: DataFrame, col: str = "status", keep: str = text.GOOD_SERVICE,
                  other: str = text.DELAY) -> DataFrame:
    """Map every value of ``col`` except exactly ``keep`` to ``other``; NULL stays."""
    return df.withColumn(col, text.recode_status(col, keep, other))


def nullify_sentinels(df: DataFrame, values: Sequence[str] = SENTINELS,
                      cols: Iterable[str] | None = None) -> DataFrame:
    """Turn exact, case-sensitive sentinel strings into NULL in the string columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: text.null_if_in(c, values) for c in cols})


def parse_timestamp(df: DataFrame, col: str = "Timestamp") -> DataFrame:
    """Replace ``col`` by its strict ``dd/MM/yyyy HH:mm`` parse (``timestamp_ntz``)."""
    return df.withColumn(col, text.parse_report_time(col))


def rejection_rule(route: str | Column = "route", timedetails: str | Column = "timedetails",
                   junk: Sequence[str] = JUNK_TIMEDETAILS) -> Column:
    """Name of the first cleaning rule a (quote-stripped) row fails, or NULL if it passes."""
    r = F.col(route) if isinstance(route, str) else route
    t = F.col(timedetails) if isinstance(timedetails, str) else timedetails
    return (
        F.when(r.isNull(), F.lit("null_route"))
        .when(t.isNull(), F.lit("null_time"))
        .when(text.is_blank(t), F.lit("blank_time"))
        .when(text.contains_ignore_case(t, "timedetails"), F.lit("header"))
        .when(t.isin(list(junk)), F.lit("junk"))
    )


def filter_loadable(df: DataFrame, junk: Sequence[str] = JUNK_TIMEDETAILS) -> DataFrame:
    """Keep quote-stripped rows that pass every rejection rule.

    Written as a conjunction rather than through :func:`rejection_rule`.
    Callers reading Parquet should check NULLs on the raw columns first (as
    :func:`clean_reports` does), so those checks reach the scan as pushed filters.
    """
    t = F.col("timedetails")
    return df.filter(
        F.col("route").isNotNull() & t.isNotNull() & ~text.is_blank(t)
        & ~text.contains_ignore_case(t, "timedetails") & ~t.isin(list(junk))
    )


def clean_rows(raw: DataFrame, junk: Sequence[str] = JUNK_TIMEDETAILS,
               keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Landed rows cleaned into loadable reports, repeats kept.

    Strip quote runs, drop rows failing a rejection rule and recode the
    status; only the report columns are kept.
    """
    return (
        raw.transform(require_not_null, ["route", "timedetails"])
        .transform(strip_quotes)
        .transform(filter_loadable, junk=junk)
        .transform(recode_status)
        .select(*keys)
    )


def clean_reports(raw: DataFrame, junk: Sequence[str] = JUNK_TIMEDETAILS,
                  keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Landed rows to distinct loadable reports: :func:`clean_rows`, one row per tuple.

    Deduplication is a hash aggregate whose partial, map-side step collapses
    repeated reports before anything is shuffled, so a report landed many
    times costs little. NULLs compare equal.
    """
    return clean_rows(raw, junk, keys).distinct()


def parsed_rows(raw: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Quote-stripped landed rows whose time parses strictly, repeats kept.

    Keeps rows with a non-NULL line and status, adds ``t`` (the report time,
    zone-less) and ``delayed`` (status is not exactly Good Service). Status
    is not recoded and ``line`` is kept as stored.
    """
    rows = (
        raw.transform(require_not_null, ["timedetails", "line", "status"])
        .transform(strip_quotes)
        .select(*keys)
        .withColumn("t", text.parse_report_time("timedetails"))
        .filter(F.col("t").isNotNull() & F.col("line").isNotNull() & F.col("status").isNotNull())
    )
    return rows.withColumn("delayed", text.is_delayed("status"))


def parsed_reports(raw: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Distinct reports of :func:`parsed_rows`: one row per six-column tuple, NULLs equal.

    ``t`` and ``delayed`` are functions of the tuple, so they do not widen it.
    """
    return parsed_rows(raw, keys).dropDuplicates(list(keys))


def quarantine_rejected(raw: DataFrame, junk: Sequence[str] = JUNK_TIMEDETAILS) -> DataFrame:
    """Rows the cleaning rejects, as landed, with the first rule each one failed.

    Output columns: ``id``, the unstripped ``timedetails`` and ``route``, and
    ``rule``. Rows that pass are absent; deduplication is not a rejection.
    """
    rule = rejection_rule(text.strip_quote_runs("route"), text.strip_quote_runs("timedetails"), junk)
    return raw.select("id", "timedetails", "route", rule.alias("rule")).filter(F.col("rule").isNotNull())
