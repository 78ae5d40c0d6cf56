"""Numeric column expressions: rounding, safe division, validity and money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Round the scaled double half to even, as NumPy and pandas do.

    ``bround`` rounds the decimal text instead, which disagrees on values such
    as 1.015 whose binary value lies just below the tie.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """Division that gives null for a zero or null denominator instead of failing."""
    return F.try_divide(_col(num), _col(den))


def is_half_step(c, lo: float = 0.5, hi: float = 5.0) -> Column:
    """True for non-null values in [lo, hi] that are a multiple of 0.5."""
    x = _col(c)
    return F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (x >= lo) & (x <= hi) & (F.floor(x * 2) == x * 2),
        F.lit(False),
    )


_PAREN = r"^\((\d+)\)$"
_MINUS = r"^-(\d+)$"
_PLAIN = r"^(\d+)$"


def accounting_amount(c, precision: int = 18, scale: int = 2) -> Column:
    """Accounting text to a decimal: ``(n)`` and ``-n`` are negative, ``n`` positive.

    Surrounding white space is ignored; anything else gives null.
    """
    from tessera.functions.text import strip_space

    s = strip_space(c)
    dtype = f"decimal({precision},{scale})"
    return (
        F.when(s.rlike(_PAREN), -F.regexp_extract(s, _PAREN, 1).try_cast(dtype))
        .when(s.rlike(_MINUS), -F.regexp_extract(s, _MINUS, 1).try_cast(dtype))
        .when(s.rlike(_PLAIN), F.regexp_extract(s, _PLAIN, 1).try_cast(dtype))
    )
