"""Operators against brute-force NumPy/pandas results on small hand-made tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import regression
from tessera.operators.aggregate import best_per_group, rows_at_extreme, share_of_total, top_k
from tessera.operators.calendar import month_calendar, resample_monthly
from tessera.operators.classify import confusion_counts
from tessera.operators.distribution import (
    box_summary,
    correlation_matrix,
    exact_quantiles,
    gaussian_kde,
    grid_counts,
    histogram,
    zscore,
)
from tessera.operators.profile import describe_by_group, describe_numeric, describe_text, distinct_counts, table_profile
from tessera.operators.regression import line_fit
from tessera.operators.reshape import one_hot_drop_first, pivot_long
from tessera.operators.sampling import seeded_sample, seeded_split
from tessera.operators.sets import set_except, set_intersect, set_union, union_tagged


def test_histogram_literal_case(spark):
    vals = [1, 2, 2, 3, 3, 3, 4, 4, 5, 5, 5, 5, 6, 6, 6, 7, 7]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = histogram(df, "x", 5, "n").orderBy("bin").collect()
    assert [r.n for r in rows] == [3, 3, 2, 4, 5]
    assert [round(r.lo, 9) for r in rows] == [1.0, 2.2, 3.4, 4.6, 5.8]
    assert rows[-1].hi == 7.0


def test_histogram_matches_numpy_and_constant_column(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 7.0, 500), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = [r.n for r in histogram(df, "x", 10, "n").orderBy("bin").collect()]
    want, _ = np.histogram(vals, bins=10)
    assert got == list(want)
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    rows = histogram(const, "x", 10, "n").orderBy("bin").collect()
    assert rows[0].lo == 3.5 and rows[-1].hi == 4.5 and sum(r.n for r in rows) == 2


def test_grid_counts_sum(spark):
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(100)], "a double, b double")
    rows = grid_counts(df, "a", "b", 10, "n").collect()
    assert sum(r.n for r in rows) == 100
    assert all(0 <= r.a_bin < 10 and 0 <= r.b_bin < 10 for r in rows)


def test_gaussian_kde_matches_direct_sum(spark):
    vals = np.array([3, 3, 5, 8, 13, 13, 13, 40], dtype=float)
    df = spark.createDataFrame([(float(v),) for v in vals], "c double")
    rows = gaussian_kde(df, "c", 50).orderBy("point").collect()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 50)
    want = np.exp(-((grid[:, None] - vals[None, :]) ** 2) / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in rows], grid)
    assert np.allclose([r.density for r in rows], want)


def test_box_summary_matches_numpy(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 4.0, 100.0, -50.0, 3.5]
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 1.0)], "k string, v double")
    rows = {r.k: r for r in box_summary(df, "v", ["k"]).collect()}
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    g = rows["g"]
    assert (g.n, g.q1, g.median, g.q3) == (8, q1, med, q3)
    assert (g.low_whisker, g.high_whisker, g.outliers) == (min(inside), max(inside), len(vals) - len(inside))
    whole = box_summary(df.where("k = 'g'"), "v").first()
    assert (whole.n, whole.q1, whole.outliers) == (8, q1, 2)


def test_correlation_matrix_pairwise_nulls_and_constants(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 8.0, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.var_a, r.var_b): r for r in correlation_matrix(df, ["a", "b", "c"], with_pairs=True).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    assert math.isclose(got[("a", "b")].corr, pdf["a"].corr(pdf["b"]))
    assert got[("a", "b")].pairs == 3 and got[("b", "a")].corr == got[("a", "b")].corr
    assert got[("a", "a")].corr == 1.0 and got[("c", "c")].corr is None and got[("a", "c")].corr is None


def test_zscore_population(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 60.0)], "id long, v double")
    z = [r.z for r in zscore(df, "v").orderBy("id").collect()]
    arr = np.array([10.0, 20.0, 60.0])
    assert np.allclose(z, (arr - arr.mean()) / arr.std())
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, v double")
    assert [r.z for r in zscore(const, "v").collect()] == [None, None]


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(7)
    n = 200
    x = rng.integers(0, 2, size=(n, 3)).astype(float)
    y = 1.5 + x @ np.array([0.7, -1.2, 0.3]) + rng.normal(0, 0.5, n)
    df = spark.createDataFrame([tuple(map(float, row)) + (float(t),) for row, t in zip(x, y)], "a double, b double, c double, y double")
    res = regression.fit_ols(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(n), x])
    beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(res.estimate, beta)
    s2 = rss[0] / (n - 4)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * s2)
    assert np.allclose(res.std_error, se)
    r2 = 1 - rss[0] / ((y - y.mean()) ** 2).sum()
    assert math.isclose(res.r2, r2, rel_tol=1e-9)
    assert 0 <= min(res.p_value) and max(res.p_value) <= 1


def test_t_and_f_tails_known_values(spark):
    # Two-sided p of t = 2.0 with 10 df, and the 97.5% quantile with 20 df.
    assert math.isclose(regression.t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(regression.t_quantile(0.975, 20), 2.08596345, rel_tol=1e-7)
    # Upper tail of F(3, 30) at 2.92 is about 0.05.
    assert math.isclose(regression.f_upper_p(2.922277, 3, 30), 0.05, rel_tol=1e-4)


def test_pivot_long_fills_every_level(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "k string, p string, v long")
    got = sorted(tuple(r) for r in pivot_long(df, ["k"], "p", {"s": F.sum("v"), "n": F.count(F.lit(1))},
                                              fill={"n": 0}).collect())
    assert got == [("a", "x", 1, 1), ("a", "y", 2, 1), ("b", "x", 3, 1), ("b", "y", None, 0)]


def test_one_hot_drop_first(spark):
    df = spark.createDataFrame([("Sun",), ("Fri",), ("Sat",)], "day string")
    out = one_hot_drop_first(df, ["day"])
    assert out.columns == ["day_Sat", "day_Sun"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (0, 0), (1, 0)]


def test_one_hot_keeps_levels_that_differ_in_case(spark):
    df = spark.createDataFrame([("Drama",), ("drama",), ("Action",), (None,)], "g string")
    out = one_hot_drop_first(df, ["g"])
    assert out.columns == ["g_Drama", "g_drama_2"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (0, 1), (0, 0), (0, 0)]


def test_pivot_long_takes_levels_that_differ_in_case_null_keys_and_many_levels(spark):
    rows = [(None, "Drama", 1), (None, "drama", 2), ("a", None, 3)]
    df = spark.createDataFrame(rows, "k string, p string, v long")
    got = {(r.k, r.p): r.s for r in pivot_long(df, ["k"], "p", {"s": F.sum("v")}).collect()}
    assert got == {(None, "Drama"): 1, (None, "drama"): 2, ("a", "Drama"): None, ("a", "drama"): None}
    wide = spark.range(12_000).select(F.lit(1).alias("k"), F.col("id").alias("p"))
    assert pivot_long(wide, ["k"], "p", {"n": F.count("*")}).count() == 12_000


def test_month_calendar_and_resample_keep_gaps(spark):
    df = spark.createDataFrame([("2018-10-03", 5), ("2018-12-31", 7), ("2018-10-20", 1)], "d string, q long")
    df = df.withColumn("d", F.to_date("d"))
    months = [r.month.isoformat() for r in month_calendar(df.select(F.trunc("d", "month").alias("m")), "m").collect()]
    assert months == ["2018-10-01", "2018-11-01", "2018-12-01"]
    out = resample_monthly(df, "d", {"q": F.sum("q")}, fill={"q": 0}, label="end").orderBy("month_end").collect()
    assert [(r.month_end.isoformat(), r.q) for r in out] == [("2018-10-31", 6), ("2018-11-30", 0), ("2018-12-31", 7)]


def test_best_per_group_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("t", 7, 3), ("t", 4, 3), ("t", 9, 1), ("u", 1, 2)], "g string, p long, n long")
    got = sorted(tuple(r) for r in best_per_group(df, ["g"], "n", ["p"]).collect())
    assert got == [("t", 4, 3), ("u", 1, 2)]


def test_top_k_and_share_and_extremes(spark):
    df = spark.createDataFrame([("a", 20), ("b", 30), ("c", 25), ("d", 15)], "k string, n long")
    assert [r.k for r in top_k(df, [F.desc("n"), F.asc("k")], 2).orderBy("rank").collect()] == ["b", "c"]
    pct = {r.k: r.pct for r in share_of_total(df, "n").collect()}
    assert pct == {"a": 22.2, "b": 33.3, "c": 27.8, "d": 16.7}
    tied = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 4.0), (4, None)], "id long, h double")
    assert sorted(r.id for r in rows_at_extreme(tied, "h").collect()) == [1, 2]


def test_sets(spark):
    a = spark.createDataFrame([(i,) for i in [0, 1, 2, 3]], "k long")
    b = spark.createDataFrame([(i,) for i in [1, 3, 4, 5, 6]], "k long")
    assert sorted(r.k for r in set_intersect(a, b).collect()) == [1, 3]
    assert sorted(r.k for r in set_except(a, b).collect()) == [0, 2]
    assert sorted(r.k for r in set_union(a, b).collect()) == list(range(7))
    tagged = union_tagged({"x": a, "y": b})
    assert tagged.where("source = 'y'").count() == 5


def test_seeded_sample_and_split_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    s1 = [r.k for r in seeded_sample(df, 7, "k", 10).collect()]
    s2 = [r.k for r in seeded_sample(df.repartition(13), 7, "k", 10).collect()]
    assert s1 == s2 and len(set(s1)) == 10
    sp1 = {r.k: r.split for r in seeded_split(df, 33, ["k"], 0.1).collect()}
    sp2 = {r.k: r.split for r in seeded_split(df.repartition(5), 33, ["k"], 0.1).collect()}
    assert sp1 == sp2 and 50 < sum(v == "test" for v in sp1.values()) < 150


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, "x"), ("b", 4.0, "x"), (None, 7.0, "y")],
                               "s string, v double, t string")
    prof = {r.column: r for r in table_profile(df).collect()}
    assert (prof["s"].rows, prof["s"].nulls, prof["t"].non_null, prof["v"].type) == (4, 1, 3, "double")
    d = describe_numeric(df, ["v"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 3.0, 4.75) and math.isclose(d.std, np.std([1, 2, 4, 7], ddof=1))
    t = {r.column: r for r in describe_text(df, ["s", "t"]).collect()}
    assert (t["s"]["count"], t["s"]["unique"], t["s"].top, t["s"].freq) == (3, 2, "a", 2)
    assert (t["t"].top, t["t"].freq) == ("x", 2)
    dc = {r.column: (r.distinct, r.has_null) for r in distinct_counts(df, ["s", "v"]).collect()}
    assert dc == {"s": (3, True), "v": (4, False)}


def test_confusion_counts_has_every_cell(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 2)], "label long, prediction long")
    rows = confusion_counts(df, "label", "prediction", 3, "n").collect()
    assert len(rows) == 9 and sum(r.n for r in rows) == 4
    assert {(r.label, r.prediction): r.n for r in rows}[(2, 2)] == 2


@pytest.mark.parametrize("values", [[4, 1, 7], [4, 1, 2, 7], [1], [1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 8]])
def test_group_median_literal_cases(spark, values):
    df = spark.createDataFrame([("g", float(v)) for v in values], "k string, v double")
    assert exact_quantiles(df, "v", [0.5], ["k"]).first().q0 == float(np.median(values))


@pytest.mark.parametrize("grouped", [False, True])
def test_exact_quantiles_match_numpy(spark, grouped):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 50, 700).astype(float), rng.normal(100, 30, 300).round(3)])
    keys = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(keys, vals)], "g long, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    if grouped:
        got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, "v", probs, ["g"], slices=8).collect()}
        for g in range(3):
            assert np.allclose(got[g], np.percentile(vals[keys == g], [p * 100 for p in probs]))
    else:
        row = exact_quantiles(df, "v", probs, slices=8).first()
        assert np.allclose([row[f"q{i}"] for i in range(len(probs))], np.percentile(vals, [p * 100 for p in probs]))


def test_quantiles_of_a_dominant_group_are_sorted_in_small_parts(spark):
    """One group holds nearly all rows, over many scales; another has no key."""
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(0, 6, 30_000), -rng.lognormal(0, 6, 10_000), np.zeros(5_000)])
    rows = [("big", float(v)) for v in values] + [("one", 7.0), (None, 1.0), (None, 2.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    found = {r.g: r for r in describe_by_group(df, ["g"], "v").collect()}
    assert np.allclose([found["big"][q] for q in ("q25", "q50", "q75")], np.percentile(values, [25, 50, 75]), rtol=1e-12)
    assert (found["one"].q25, found["one"].std, found[None].q50) == (7.0, None, 1.5)
    assert (found["none"]["count"], found["none"].q50, found["none"].max) == (0, None, None)


def test_box_summary_of_groups_without_values_or_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 99.0), (None, 3.0), ("a", None)], "g string, v double")
    rows = box_summary(df, "v", ["g"]).collect()
    assert [(r.g, r.n, r.outliers, r.high_whisker) for r in rows] == [(None, 4, 1, 3.0)]
    assert box_summary(df.where("v is null"), "v").first().n == 0


def test_grid_per_group_covers_each_range(spark):
    rng = np.random.default_rng(9)
    points = {g: rng.normal(0, scale, (200, 2)) for g, scale in (("narrow", 1e-3), ("wide", 1e6))}
    df = spark.createDataFrame([(g, *map(float, p)) for g, ps in points.items() for p in ps], "g string, x double, y double")
    cells = grid_counts(df, "x", "y", 5, "n", ["g"]).collect()
    for g, ps in points.items():
        expected, _, _ = np.histogram2d(ps[:, 0], ps[:, 1], 5)
        got = np.zeros((5, 5))
        for r in cells:
            if r.g == g:
                got[r.x_bin, r.y_bin] = r.n
        assert (got == expected).all()


def test_line_fit_of_constant_and_single_points(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(1e6, 1, 500)
    y = 3 * x + rng.normal(0, 1, 500)
    rows = [("line", float(a), float(b)) for a, b in zip(x, y)]
    rows += [("flat", 1.0, 2.0), ("flat", 2.0, 2.0), ("upright", 1.0, 2.0), ("upright", 1.0, 3.0), ("single", 1.0, 1.0), ("line", None, 0.0)]
    found = {r.g: r for r in line_fit(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y", ["g"]).collect()}
    slope, intercept = np.polyfit(x - x.mean(), y, 1)
    assert np.allclose([found["line"].slope, found["line"].correlation], [slope, np.corrcoef(x, y)[0, 1]])
    assert np.isclose(found["line"].intercept, intercept - slope * x.mean(), rtol=1e-6)
    assert (found["flat"].slope, found["flat"].intercept, found["flat"].correlation) == (0.0, 2.0, None)
    assert (found["upright"].slope, found["upright"].correlation) == (None, None)
    assert (found["single"].x_std, found["single"].slope, found["single"]["count"]) == (None, None, 1)
