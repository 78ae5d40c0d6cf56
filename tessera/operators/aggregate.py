"""Grouped aggregates that go beyond a single built-in call.

Every operator here aggregates with partial (map-side) aggregation, so a key
holding a large share of the rows is pre-combined inside each task before the
shuffle; none of them gathers a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_even, safe_div


def best_per_group(
    df: DataFrame,
    group_cols: list[str],
    score: str,
    tie_cols: list[str],
    keep: list[str] | None = None,
) -> DataFrame:
    """For each group, the row with the largest ``score``; ties go to the smallest ``tie_cols``.

    Implemented as a ``min_by`` aggregate over an ordering struct, which combines
    partially per task: no window sort of the whole group is needed.
    """
    keep = keep if keep is not None else tie_cols + [score]
    order = F.struct((-F.col(score)).alias("__s"), *[F.col(c) for c in tie_cols])
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("__best")
    return df.groupBy(*group_cols).agg(best).select(*group_cols, "__best.*")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the rank window then sorts only those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def argmax_row(df: DataFrame, score: str, tie_cols: list[str]) -> DataFrame:
    """The single row with the largest ``score`` (ties: smallest ``tie_cols``)."""
    return df.orderBy(F.desc(score), *[F.asc(c) for c in tie_cols]).limit(1)


def rows_at_extreme(df: DataFrame, column: str, which: str = "max") -> DataFrame:
    """All rows whose ``column`` equals its overall maximum (or minimum); ties kept.

    The extreme is a scalar subquery, so the filter needs no join at all.
    """
    agg = F.max(column) if which == "max" else F.min(column)
    target = df.select(agg).scalar()
    return df.where(F.col(column) == target)


def share_of_total(df: DataFrame, count_col: str, pct_name: str = "pct", digits: int = 1) -> DataFrame:
    """Each row's percentage of the column total, rounded half to even."""
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(pct_name, round_half_even(safe_div(F.col(count_col) * 100.0, total), digits))


def success_rate(
    df: DataFrame, group_cols: list[str], success: Column, rate_digits: int | None = None
) -> DataFrame:
    """Attempts, successes and 100 * successes / attempts per group."""
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(success).alias("successes"),
    )
    rate = safe_div(F.col("successes") * 100.0, F.col("attempts"))
    if rate_digits is not None:
        rate = round_half_even(rate, rate_digits)
    return out.withColumn("rate", rate)


def ratio_of_sums(df: DataFrame, group_cols: list[str], num: str, den: str, names=("num", "den", "ratio")) -> DataFrame:
    """sum(num) / sum(den) per group: a ratio of totals, not a mean of ratios."""
    n, d, r = names
    return df.groupBy(*group_cols).agg(F.sum(num).alias(n), F.sum(den).alias(d)).withColumn(
        r, safe_div(F.col(n), F.col(d))
    )


def per_distinct(total: Column, members: Column) -> Column:
    """``total / members`` rounded half to even to a whole number (null for no members).

    With ``total = sum(value)`` and ``members = count(distinct member)`` this is
    a group's total per distinct member, such as revenue per order.
    """
    return F.rint(safe_div(total, members)).cast("long")
