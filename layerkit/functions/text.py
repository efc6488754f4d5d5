"""Null-safe comparison, text normalisation and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same_value(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when the values are equal or both null; never null.

    Case, white space and Unicode form all count, and an empty string differs
    from null.
    """
    return _col(a).eqNullSafe(_col(b))


def equal_flag(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 where :func:`same_value` holds, else 0, as a non-null int."""
    return same_value(a, b).cast("int")


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squash_space(c: ColumnOrName) -> Column:
    """Strip the ends and make each inner run of white space one space."""
    return F.regexp_replace(strip_space(c), r"\s+", " ")


def fold_case(c: ColumnOrName) -> Column:
    """Case-fold text for comparisons without case.

    Upper-casing first maps characters such as the German sharp s to their
    full folded form before lower-casing.
    """
    return F.lower(F.upper(_col(c)))


def text_key(c: ColumnOrName) -> Column:
    """Normalised matching key: squashed white space, folded case."""
    return fold_case(squash_space(c))


def parse_timestamp(c: ColumnOrName) -> Column:
    """ISO-8601 text as a timestamp; null when null or unparseable."""
    return _col(c).try_cast("timestamp")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: ColumnOrName) -> Column:
    """An instant as 'YYYY-MM-DD HH:MM:SS' in UTC, whatever the session time zone.

    Built from the instant's seconds since the epoch, never from a local wall
    clock, so daylight-saving gaps and overlaps of the session zone cannot
    shift it.
    """
    secs = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))
    days = F.floor(secs / F.lit(86_400))
    sod = secs - days * F.lit(86_400)

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "),
                    two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(sod % 3600 / 60)), F.lit(":"), two(sod % 60))


def days_before(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Exact days (24-hour periods) from ``earlier`` to ``later``, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(86_400_000_000.0)


def as_text(c: ColumnOrName, data_type) -> Column:
    """Any scalar value as text: timestamps in UTC to the second, numbers in decimal."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.TimestampType):
        return utc_text(c)
    if isinstance(data_type, T.StringType):
        return _col(c)
    return _col(c).cast("string")
