"""Lenient percent-decoding of URLs cut at arbitrary places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-digit hex escape is literal text.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def percent_decode(c) -> Column:
    """Decode %XX escapes as UTF-8 and keep everything else as written.

    Runs of escapes become bytes decoded as UTF-8 with each invalid or truncated
    sequence replaced by U+FFFD; a stray '%' stays '%', and '+' stays '+'
    (this is path decoding, not form decoding).  Spark's ``url_decode`` rejects
    stray '%' and turns '+' into a space, so both are escaped first.
    """
    x = F.col(c) if isinstance(c, str) else c
    escaped = F.regexp_replace(F.regexp_replace(x, _STRAY_PERCENT, "%25"), r"\+", "%2B")
    return F.url_decode(escaped)
