"""Ordinary least squares from a distributed Gram matrix.

The executors compute X'X, X'y and y'y with one aggregate (each task folds its
rows into (k+1)(k+2)/2 running sums), so only a (k+1)-square matrix reaches the
driver whatever the row count.  The driver solves it, and a second aggregate
pass computes the residual and total sums of squares exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# -------------------------------------------------------------------- tails
def _distributions():
    """The distributions of Apache Commons Math, which Spark ships."""
    return SparkSession.active()._jvm.org.apache.commons.math3.distribution


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    return float("nan") if math.isnan(t) else 2.0 * _distributions().TDistribution(float(df)).cumulativeProbability(-abs(t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student t with ``df`` degrees of freedom."""
    return _distributions().TDistribution(float(df)).inverseCumulativeProbability(p)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution; taken as the lower tail of 1/F, which keeps small values exact."""
    if math.isnan(f):
        return float("nan")
    return 1.0 if f <= 0 else _distributions().FDistribution(float(d2), float(d1)).cumulativeProbability(1.0 / f)


# ---------------------------------------------------------------------- fit
@dataclass
class OlsResult:
    terms: list[str]
    estimate: list[float]
    std_error: list[float]
    t_value: list[float]
    p_value: list[float]
    ci_low: list[float]
    ci_high: list[float]
    n: int
    k: int
    r2: float
    adj_r2: float
    f_stat: float
    f_p_value: float


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def fit_ols(df: DataFrame, response: str, predictors: list[str], level: float = 0.95) -> OlsResult:
    """Least squares of ``response`` on an intercept and ``predictors`` (rows with nulls dropped)."""
    cols = [response] + predictors
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    xs = [F.lit(1.0)] + [F.col(c) for c in predictors]
    y = F.col(response)
    p = len(xs)
    exprs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        exprs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    sums = data.agg(*exprs).first()
    n = int(sums["n"])
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"] or 0.0
        xty[i] = sums[f"xy_{i}"] or 0.0
    xtx_inv = np.linalg.pinv(xtx)
    beta = xtx_inv @ xty

    fitted = sum((F.lit(float(b)) * x for b, x in zip(beta, xs)), F.lit(0.0))
    ybar = float(xty[0] / n) if n else float("nan")
    ss = data.agg(
        F.sum(F.pow(y - fitted, 2)).alias("rss"), F.sum(F.pow(y - F.lit(ybar), 2)).alias("tss")
    ).first()
    rss, tss = float(ss["rss"] or 0.0), float(ss["tss"] or 0.0)

    dof = n - p
    s2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.clip(np.diag(xtx_inv) * s2, 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        tvals = beta / se
    pvals = [t_two_sided_p(float(t), dof) if dof > 0 else float("nan") for t in tvals]
    tq = t_quantile(0.5 + level / 2.0, dof) if dof > 0 else float("nan")
    k = p - 1
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k - 1) if n - k - 1 > 0 else float("nan")
    fstat = (r2 / k) / ((1.0 - r2) / (n - k - 1)) if k > 0 and n - k - 1 > 0 and r2 < 1 else float("nan")
    return OlsResult(
        terms=["const"] + predictors,
        estimate=[float(b) for b in beta],
        std_error=[float(s) for s in se],
        t_value=[float(t) for t in tvals],
        p_value=pvals,
        ci_low=[float(b - tq * s) for b, s in zip(beta, se)],
        ci_high=[float(b + tq * s) for b, s in zip(beta, se)],
        n=n, k=k, r2=r2, adj_r2=adj, f_stat=fstat,
        f_p_value=f_upper_p(fstat, k, n - k - 1) if not math.isnan(fstat) else float("nan"),
    )


def coefficient_rows(label: str, res: OlsResult) -> list[tuple]:
    return [
        (label, term, *[_nan_to_none(v) for v in vals])
        for term, *vals in zip(
            res.terms, res.estimate, res.std_error, res.t_value, res.p_value, res.ci_low, res.ci_high
        )
    ]


def fit_row(label: str, res: OlsResult) -> tuple:
    return (label, res.n, *[_nan_to_none(v) for v in (res.r2, res.adj_r2, res.f_stat, res.f_p_value)])


def line_fit(df: DataFrame, x: str, y: str, group_cols: list[str]) -> DataFrame:
    """Means, sample deviations, correlation and the line ``y = intercept + slope * x`` of every group.

    One grouped aggregate; rows lacking ``x`` or ``y`` are left out.  The correlation is null
    where a measure is constant, the line where ``x`` is, and both for a single row.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(x).alias("x_mean"),
        F.stddev_samp(x).alias("x_std"),
        F.avg(y).alias("y_mean"),
        F.stddev_samp(y).alias("y_std"),
        F.covar_samp(x, y).alias("__cov"),
        F.struct((F.min(x) < F.max(x)).alias("x"), (F.min(y) < F.max(y)).alias("y")).alias("__varies"),
    )
    varies, cov = F.col("__varies"), F.col("__cov")
    r = cov / F.col("x_std") / F.col("y_std")
    slope = F.when(varies["x"], cov / F.col("x_std") / F.col("x_std"))
    return stats.select(
        *group_cols, "count", "x_mean", "x_std", "y_mean", "y_std",
        F.when(varies["x"] & varies["y"], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"),
        slope.alias("slope"),
        (F.col("y_mean") - slope * F.col("x_mean")).alias("intercept"),
    )
