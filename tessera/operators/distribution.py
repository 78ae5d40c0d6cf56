"""Distribution summaries: histograms, grids, kernel density, box summaries,
intervals, standard scores and correlation matrices.

Whole-table statistics (bounds, means, deviations) enter row-level expressions
as scalar subqueries: Spark computes them once and broadcasts the value, so no
join with a one-row table and no unpartitioned window is needed.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_div


# ---------------------------------------------------------------- histograms
def _edges(lo: Column, hi: Column):
    """Equal bounds widen by 0.5 on each side, as a one-point histogram does."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def _edge(lo: Column, hi: Column, bins: int, i: Column) -> Column:
    """Left edge of bin ``i`` (``i == bins`` gives the right end exactly)."""
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= bins, hi).otherwise(i.cast("double") * step + lo)


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` equal-width bins over [lo, hi]; the last bin is closed.

    The first guess from the scaled offset is corrected against the actual edge
    values, so a value sitting on a rounded edge lands where the edges say.
    """
    guess = F.least(
        ((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(bins - 1)
    )
    below = x < _edge(lo, hi, bins, guess)
    above = (guess < bins - 1) & (x >= _edge(lo, hi, bins, guess + 1))
    return F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)


def histogram(df: DataFrame, column: str, bins: int = 10, count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; every bin is listed.

    Values are counted per bin with partial aggregation, then matched to the
    ``bins``-row list of bins, so the result is exact at any scale.
    """
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    # One struct-valued scalar subquery: both bounds come from a single scan.
    b = vals.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = _edges(b["lo"], b["hi"])
    counted = vals.select(bin_index(F.col("x"), lo, hi, bins).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias(count_name)
    )
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        _edge(lo, hi, bins, F.col("bin")).alias("lo"),
        _edge(lo, hi, bins, F.col("bin") + 1).alias("hi"),
    )
    return frame.join(counted, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def grid_counts(
    df: DataFrame, x: str, y: str, bins: int = 10, count_name: str = "count", group_cols: list[str] | None = None
) -> DataFrame:
    """Counts of (x bin, y bin) cells holding at least one row; bins as in :func:`histogram`.

    With ``group_cols``, every group has a grid over its own range.
    """
    keys = list(group_cols or [])
    vals = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")
    )
    names = {"xlo": F.min("__x"), "xhi": F.max("__x"), "ylo": F.min("__y"), "yhi": F.max("__y")}
    bounds = F.struct(*[value.alias(name) for name, value in names.items()])
    if keys:
        vals = join_groups(vals, vals.groupBy(*keys).agg(bounds.alias("__b")), keys)
        b = F.col("__b")
    else:
        b = vals.select(bounds).scalar()
    xlo, xhi = _edges(b["xlo"], b["xhi"])
    ylo, yhi = _edges(b["ylo"], b["yhi"])
    return vals.select(
        *keys,
        bin_index(F.col("__x"), xlo, xhi, bins).alias(f"{x}_bin"),
        bin_index(F.col("__y"), ylo, yhi, bins).alias(f"{y}_bin"),
    ).groupBy(*keys, f"{x}_bin", f"{y}_bin").agg(F.count(F.lit(1)).alias(count_name))


# ------------------------------------------------------------ kernel density
def gaussian_kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``column`` on an even grid, Scott's bandwidth.

    h = s * n^(-1/5); the grid runs from min - 3h to max + 3h.  Rows are first
    collapsed to (value, weight), so the kernel is evaluated once per distinct
    value and grid point, and summed per point with partial aggregation.
    """
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    st = vals.select(F.struct(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    )).scalar()
    n = st["n"]
    h = st["s"] * F.pow(n.cast("double"), F.lit(-0.2))
    start = st["lo"] - 3 * h
    stop = st["hi"] + 3 * h
    step = (stop - start) / F.lit(float(points - 1))
    point = F.col("point")
    x = F.when(point == points - 1, stop).otherwise(point.cast("double") * step + start)
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    contrib = weighted.select(
        "v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "point",
        (F.col("w") * F.exp(-F.pow(x - F.col("v"), 2) / (2 * h * h))).alias("k"),
    )
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return contrib.groupBy("point").agg(F.sum("k").alias("k")).select(
        F.col("point").cast("int").alias("point"), x.alias("x"), (F.col("k") / norm).alias("density")
    )


# -------------------------------------------------------------- box summary
def box_summary(
    df: DataFrame, column: str, group_cols: list[str] | None = None, approx_accuracy: int | None = None
) -> DataFrame:
    """n, quartiles, whiskers (furthest values within 1.5 IQR) and outlier count.

    Quartiles are exact (:func:`exact_quantiles`, linear interpolation) unless
    ``approx_accuracy`` asks for the mergeable ``percentile_approx`` sketch.
    Values are counted first; the fences then meet each distinct value once.
    """
    keys = list(group_cols or [])
    counts = value_counts_of(df, column, keys)
    probs = [0.25, 0.5, 0.75]
    if approx_accuracy is not None:
        value = F.col(f"`{column}`").cast("double")
        sketch = F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), approx_accuracy).alias("q")
        quart = df.where(value.isNotNull()).groupBy(*keys).agg(sketch).select(*keys, *[F.col("q")[i].alias(f"q{i}") for i in range(3)])
    else:
        quart = quantiles_of_counts(counts, probs, keys)
    if keys:
        fenced = join_groups(counts, quart, keys)
    else:
        whole = quart.select(F.struct("*")).scalar()
        fenced = counts.select("*", *[whole[f"q{i}"].alias(f"q{i}") for i in range(3)])
    v, c, q1, q3 = F.col("v"), F.col("c"), F.col("q0"), F.col("q2")
    inside = v.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return fenced.groupBy(*keys).agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.max("q0").alias("q1"), F.max("q1").alias("median"), F.max("q2").alias("q3"),
        F.min(F.when(inside, v)).alias("low_whisker"),
        F.max(F.when(inside, v)).alias("high_whisker"),
        F.coalesce(F.sum(F.when(~inside, c)), F.lit(0)).alias("outliers"),
    )


# --------------------------------------------------------- interval / zscore
def mean_interval(df: DataFrame, group_cols: list[str], column: str, z: float = 1.96) -> DataFrame:
    """Mean with a normal-approximation interval mean -/+ z * sd / sqrt(n)."""
    out = df.where(F.col(column).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(column).alias("mean"), F.stddev_samp(column).alias("std")
    )
    half = F.lit(z) * F.col("std") / F.sqrt(F.col("n"))
    return out.withColumn("ci_low", F.col("mean") - half).withColumn("ci_high", F.col("mean") + half)


def zscore(df: DataFrame, column: str, name: str = "z") -> DataFrame:
    """Standard score against the population (n) deviation; null when it is 0."""
    m = df.select(F.avg(column)).scalar()
    s = df.select(F.stddev_pop(column)).scalar()
    return df.withColumn(name, safe_div(F.col(column) - m, s))


# ------------------------------------------------------------- correlation
def correlation_matrix(df: DataFrame, columns: list[str], with_pairs: bool = False) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    One aggregate pass computes, for each unordered pair, the covariance and the
    deviations on the pair-masked values.  A constant column gives null; the
    diagonal is exactly 1 where the column varies.
    """
    exprs = []
    idx = {c: i for i, c in enumerate(columns)}
    for a, b in itertools.combinations_with_replacement(columns, 2):
        i, j = idx[a], idx[b]
        xa, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        both = xa.isNotNull() & xb.isNotNull()
        ma, mb = F.when(both, xa), F.when(both, xb)
        exprs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.covar_samp(ma, mb).alias(f"cov_{i}_{j}"),
            F.stddev_samp(ma).alias(f"sa_{i}_{j}"),
            F.stddev_samp(mb).alias(f"sb_{i}_{j}"),
        ]
    wide = df.agg(*exprs)

    def corr(i, j):
        lo_, hi_ = min(i, j), max(i, j)
        sa, sb = F.col(f"sa_{lo_}_{hi_}"), F.col(f"sb_{lo_}_{hi_}")
        ok = (sa > 0) & (sb > 0)
        if i == j:
            return F.when(ok, F.lit(1.0))
        r = safe_div(F.col(f"cov_{lo_}_{hi_}"), sa * sb)
        return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    entries = []
    for a in columns:
        for b in columns:
            i, j = idx[a], idx[b]
            fields = [F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), corr(i, j).alias("corr")]
            if with_pairs:
                fields.append(F.col(f"n_{min(i, j)}_{max(i, j)}").cast("long").alias("pairs"))
            entries.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*entries)))


# ------------------------------------------------------------ exact quantiles
def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where null equals null."""
    right = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"`__right_{k}`")) for k in keys]
    return left.join(right, same, how).drop(*[f"__right_{k}" for k in keys])


def value_counts_of(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """How often each value ``v`` of ``column`` occurs per group, as ``c``; nulls are left out."""
    value = F.col(f"`{column}`").cast("double")
    return df.where(value.isNotNull()).groupBy(*keys, value.alias("v")).agg(F.count(F.lit(1)).alias("c"))


def exact_quantiles(
    df: DataFrame, column: str, probs: list[float], group_cols: list[str] | None = None, slices: int = 1024
) -> DataFrame:
    """Exact linearly-interpolated quantiles of ``column`` per group, one column ``q<i>`` per probability.

    The value at fractional rank p(n-1) is interpolated between the values at the
    neighbouring integer ranks.
    """
    keys = list(group_cols or [])
    return quantiles_of_counts(value_counts_of(df, column, keys), probs, keys, slices)


def quantiles_of_counts(counts: DataFrame, probs: list[float], keys: list[str], slices: int = 1024) -> DataFrame:
    """:func:`exact_quantiles` of values ``v`` that occur ``c`` times in their group.

    A group's range of values is cut into ``slices``, evenly on a logarithmic scale.
    Slices are counted first, and only those that hold a wanted rank are sorted, so a
    group with most of the rows is never in one task.
    """
    scale = F.signum("v") * F.log1p(F.abs("v"))
    ends = [F.min(scale).alias("lo"), F.max(scale).alias("hi"), F.sum("c").alias("n")]
    if keys:
        placed = join_groups(counts, counts.groupBy(*keys).agg(*ends), keys)
    else:
        whole = counts.select(F.struct(*ends)).scalar()
        placed = counts.select("*", *[whole[name].alias(name) for name in ("lo", "hi", "n")])
    width = F.col("hi") - F.col("lo")
    finite = (width > 0) & (width < float("inf"))
    place = F.when(finite, F.floor((scale - F.col("lo")) / width * slices)).otherwise(0)
    placed = placed.select(*keys, "v", "c", "n", place.alias("slice"))

    # At most one row per group and slice.
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "slice").agg(F.sum("c").alias("size"), F.max("n").alias("n"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    ranks = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    wanted = [(F.col("before") <= F.floor(r) + 1) & (F.floor(r) < F.col("before") + F.col("size")) for r in ranks]
    near = join_groups(placed.drop("n"), sizes.where(functools.reduce(operator.or_, wanted)), [*keys, "slice"])
    upto = Window.partitionBy(*keys, "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("end", F.col("before") + F.sum("c").over(upto))

    def value_at(rank: Column) -> Column:
        """Ranks from ``end - c`` up to ``end`` hold the value."""
        return F.max(F.when((F.col("end") - F.col("c") <= rank) & (rank < F.col("end")), F.col("v")))

    picked = []
    for i, r in enumerate(ranks):
        low, high, part = value_at(F.floor(r)), value_at(F.floor(r) + 1), F.max(r - F.floor(r))
        picked.append((low + F.when(part > 0, part * (high - low)).otherwise(0.0)).alias(f"q{i}"))
    return near.groupBy(*keys).agg(*picked)
