"""Text column expressions, all JVM-side (no Python worker)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS: \s covers tabs, line breaks and the
# Unicode space separators, which Spark's trim() leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TOKEN = r"(?U)\S+"
# A release year is a final "(dddd)"; \d without the U flag is ASCII 0-9 only.
_FINAL_YEAR = r"\((\d{4})\)\z"

#: Year given to titles that do not end in a "(dddd)" year.
NO_YEAR = "2050"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of every kind; keep the inside."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_name(c) -> Column:
    """Stripped, lower-cased text; empty results become null."""
    s = F.lower(strip_space(c))
    return F.when(F.length(s) > 0, s)


def tokens(c) -> Column:
    """Maximal runs of non-space characters, in order."""
    return F.regexp_extract_all(_col(c), F.lit(_TOKEN), 0)


def release_year(title) -> Column:
    """Year of a title as text: the digits of a final ``(dddd)`` after stripping, else 2050."""
    t = strip_space(title)
    return F.when(t.rlike(_FINAL_YEAR), F.regexp_extract(t, _FINAL_YEAR, 1)).otherwise(
        F.lit(NO_YEAR)
    )


def tag_set(c, sep: str = "|") -> Column:
    """Distinct non-empty stripped tags of a delimited string; an empty array for null."""
    pieces = F.split(_col(c), "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep)
    cleaned = F.filter(F.transform(pieces, strip_space), lambda t: F.length(t) > 0)
    return F.coalesce(F.array_distinct(cleaned), F.array().cast("array<string>"))


def split_part(c, sep: str, index: int) -> Column:
    """0-based piece of a split on a literal separator; null when out of range."""
    import re

    return F.get(F.split(_col(c), re.escape(sep)), index)


def slice_text(c, start: int | None = None, stop: int | None = None) -> Column:
    """Characters from ``start`` up to ``stop``, counted from 0, or from the end where negative."""
    text = _col(c)
    size = F.length(text)

    def place(at: int | None, otherwise: Column) -> Column:
        if at is None:
            return otherwise
        return F.least(F.lit(at), size) if at >= 0 else F.greatest(size + at, F.lit(0))

    first = place(start, F.lit(0))
    return F.substring(text, first + 1, F.greatest(place(stop, size) - first, F.lit(0)))


def pad_start(c, width: int, fill: str = "0") -> Column:
    """Text filled at its start to ``width`` characters; longer texts stay whole."""
    text = _col(c).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit(fill))


def mask_start(c, keep: int, fill: str = "*") -> Column:
    """Text whose characters except the last ``keep`` are ``fill``; texts of ``keep`` or fewer are all ``fill``."""
    text = _col(c)
    size = F.length(text)
    return F.concat(F.repeat(F.lit(fill), F.when(size > keep, size - keep).otherwise(size)), F.when(size > keep, slice_text(text, -keep)).otherwise(""))
