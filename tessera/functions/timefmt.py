"""Parsing text and epoch times into zone-free timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ISO-shaped formats are checked with a strict pattern and then cast, which is
# several times faster than a pattern-driven parse and gives the same values.
_ISO_SHAPES = {
    "yyyy-MM-dd HH:mm:ss.SSSSSS": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
}


def parse_ntz(c, fmt: str) -> Column:
    """Text to ``timestamp_ntz`` read as written; null when it does not parse.

    ``to_timestamp_ntz`` raises on bad text under ANSI mode, so it only runs on
    rows that the tolerant ``try_to_timestamp`` accepts.
    """
    x = _col(c)
    if fmt in _ISO_SHAPES:
        return F.when(x.rlike(_ISO_SHAPES[fmt]), x.try_cast("timestamp_ntz"))
    return F.when(
        F.try_to_timestamp(x, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(x, F.lit(fmt))
    )


def parse_ntz_any(c, formats: list[str]) -> Column:
    """First format of ``formats`` that parses ``c``."""
    return F.coalesce(*[parse_ntz(c, f) for f in formats])


def parse_date(c, fmt: str) -> Column:
    """Text to ``date``; null when it does not parse."""
    x = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(x.rlike(_ISO_SHAPES[fmt]), x.try_cast("date"))
    return F.try_to_date(x, fmt)


def epoch_to_utc_ntz(c) -> Column:
    """Unix seconds to the UTC wall time as ``timestamp_ntz``, whatever the session zone."""
    return F.timestamp_add("SECOND", _col(c), _epoch_ntz())


def utc_date(c) -> Column:
    """UTC calendar date of an instant (``timestamp``), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def unix_micros_ntz(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall time."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c))


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
