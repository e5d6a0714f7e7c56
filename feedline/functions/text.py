"""Column expressions for cleaning the text fields of the status feed.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and works the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the feed wraps around values, in runs and in any mix.
QUOTE_CHARS = "'\""

# Day-first report time: exactly dd/MM/yyyy HH:mm, nothing before or after.
REPORT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# An ISO time in UTC.
UTC_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z\z"

# A non-empty string of ASCII digits.
DIGITS_PATTERN = r"^[0-9]+\z"

# An optional sign followed by ASCII digits.
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"

GOOD_SERVICE = "Good Service"
DELAY = "Delay"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quote_runs(c: str | Column) -> Column:
    """Remove the longest run of ' and " at each end; inner quotes and spaces stay.

    NULL stays NULL and a value made only of quotes becomes the empty string.
    """
    return F.btrim(_col(c), F.lit(QUOTE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or spaces-only text. Tabs are not blank."""
    col = _col(c)
    return col.isNull() | (F.btrim(col, F.lit(" ")) == F.lit(""))


def contains_ignore_case(c: str | Column, token: str) -> Column:
    """True when the lower-cased value contains ``token`` lower-cased; NULL for NULL."""
    return F.lower(_col(c)).contains(token.lower())


def parse_report_time(c: str | Column) -> Column:
    """Parse strict ``dd/MM/yyyy HH:mm`` text into a zone-less timestamp.

    Unpadded fields, trailing seconds, impossible dates and any other text
    give NULL without raising, whatever the session's ANSI or time-zone
    settings are.
    """
    col = _col(c)
    ok = col.rlike(REPORT_TIME_PATTERN)

    def part(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0)
    )
    return F.when(ok, ts)


def digits_to_long(c: str | Column) -> Column:
    """The number held by a non-empty string of ASCII digits; NULL otherwise."""
    col = _col(c)
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast("bigint"))


def to_int32_strict(c: str | Column) -> Column:
    """Signed decimal text to a 32-bit integer; other text gives NULL.

    A well-formed number outside the 32-bit range raises an error instead of
    wrapping or silently becoming NULL.
    """
    col = _col(c)
    well_formed = col.rlike(SIGNED_DIGITS_PATTERN)
    sign = F.when(col.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(col, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    wide = F.concat(sign, digits).try_cast("decimal(38,0)")
    in_range = wide.between(-(2**31), 2**31 - 1)
    return F.when(
        well_formed,
        F.when(in_range, wide.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("value out of 32-bit range: "), col)).cast("int")
        ),
    )


def recode_status(c: str | Column, keep: str = GOOD_SERVICE, other: str = DELAY) -> Column:
    """Every non-NULL value except exactly ``keep`` becomes ``other``; NULL stays."""
    col = _col(c)
    return F.when(col == F.lit(keep), col).when(col.isNotNull(), F.lit(other))


def is_delayed(status: str | Column, good: str = GOOD_SERVICE) -> Column:
    """A report is delayed unless its status is exactly ``good``."""
    return _col(status) != F.lit(good)


def null_if_in(c: str | Column, values) -> Column:
    """NULL when the value equals one of ``values`` exactly, else unchanged."""
    col = _col(c)
    return F.when(col.isin(list(values)), F.lit(None).cast("string")).otherwise(col)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """An instant truncated to the start of its UTC hour, independent of the session zone."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(micros.cast("bigint"))


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 text with a zone suffix (``...Z``) to an instant, microsecond precision."""
    return _col(c).try_cast("timestamp")


def utc_instant(c: str | Column) -> Column:
    """Text that reads exactly ``yyyy-MM-ddTHH:mm:ss``, an optional fraction and ``Z`` to an instant.

    The fraction is cut to microseconds; any other text gives NULL.
    """
    col = _col(c)
    return F.when(col.rlike(UTC_INSTANT_PATTERN), F.concat(F.rtrim(F.substring(col, 1, 26), F.lit("Z")), F.lit("Z")).try_cast("timestamp"))
