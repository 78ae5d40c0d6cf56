"""Restaurant-bill statistics: pivots, tip ratios, summaries, distributions, OLS.

``bills`` has one row per party and no key: identical rows are different
parties and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import argmax_row, ratio_of_sums
from tessera.operators.distribution import (
    correlation_matrix,
    grid_counts,
    histogram,
    mean_interval,
)
from tessera.operators.profile import describe_by_group, describe_numeric
from tessera.operators.regression import coefficient_rows, fit_ols, fit_row
from tessera.operators.reshape import one_hot_drop_first, pivot_long
from tessera.sources.tables import read_table

#: Levels of the bills' categorical columns, in code-point order; the first of
#: each is the baseline dropped by dummy coding.
LEVELS = {
    "sex": ["Female", "Male"],
    "smoker": ["No", "Yes"],
    "day": ["Fri", "Sat", "Sun", "Thur"],
    "time": ["Dinner", "Lunch"],
}
DUMMIES = ["sex_Male", "smoker_Yes", "day_Sat", "day_Sun", "day_Thur", "time_Lunch"]


def bills(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bills")


def day_time_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bill and party count for every (day, time) pair; absent totals stay null."""
    b = bills(spark, base_dir)
    return pivot_long(
        b, ["day"], "time",
        {"total": F.sum("total_bill"), "parties": F.count(F.lit(1))},
        fill={"parties": 0},
    ).select("day", "time", "total", F.col("parties").cast("long"))


def tip_per_guest(spark: SparkSession, base_dir: str) -> DataFrame:
    """sum(tip) / sum(size) per (day, time): a ratio of totals."""
    b = bills(spark, base_dir).where(F.col("tip").isNotNull())
    return ratio_of_sums(b, ["day", "time"], "tip", "size", ("tips", "guests", "tip_per_guest"))


def best_day_by_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day, and the (day, time) pair, with the largest total tips."""
    b = bills(spark, base_dir).where(F.col("tip").isNotNull())
    by_day = argmax_row(b.groupBy("day").agg(F.sum("tip").alias("tips")), "tips", ["day"])
    by_pair = argmax_row(b.groupBy("day", "time").agg(F.sum("tip").alias("tips")), "tips", ["day", "time"])
    return by_day.select(F.lit("day").alias("grain"), "day", F.lit(None).cast("string").alias("time"), "tips").unionByName(
        by_pair.select(F.lit("day_time").alias("grain"), "day", "time", "tips")
    )


def tip_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parties and mean tip percentage of the bill per (sex, smoker)."""
    b = bills(spark, base_dir)
    pct = F.when(F.col("tip").isNotNull() & (F.col("total_bill") != 0), F.col("tip") * 100.0 / F.col("total_bill"))
    return b.groupBy("sex", "smoker").agg(F.count(F.lit(1)).alias("parties"), F.avg(pct).alias("mean_tip_pct"))


def bill_dummies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression input: measures plus 0/1 dummies, each column's first level dropped."""
    b = bills(spark, base_dir)
    coded = one_hot_drop_first(b, ["sex", "smoker", "day", "time"], LEVELS)
    return coded.select("total_bill", "tip", "size", *DUMMIES)


def _fits(spark, base_dir):
    d = bill_dummies(spark, base_dir)
    return [
        ("tip", fit_ols(d.where(F.col("tip").isNotNull()), "tip", DUMMIES)),
        ("total_bill", fit_ols(d, "total_bill", DUMMIES)),
    ]


def ols_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of tip and of total bill on the dummies: estimate, error, t, p and 95% interval."""
    rows = []
    for label, res in _fits(spark, base_dir):
        rows += coefficient_rows(label, res)
    return spark.createDataFrame(
        rows,
        "response string, term string, estimate double, std_error double, t_value double, "
        "p_value double, ci_low double, ci_high double",
    )


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, R squared, adjusted R squared, F and its p-value for both fits."""
    rows = [fit_row(label, res) for label, res in _fits(spark, base_dir)]
    return spark.createDataFrame(
        rows, "response string, n bigint, r2 double, adj_r2 double, f_stat double, f_p_value double"
    )


def bill_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bills in ten equal-width bins over their range."""
    return histogram(bills(spark, base_dir), "total_bill", 10, "parties")


def tip_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tip per day with a 95% normal-approximation interval."""
    return mean_interval(bills(spark, base_dir), ["day"], "tip")


def bill_tip_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills per cell of a 10 x 10 equal-width (total bill, tip) grid."""
    b = bills(spark, base_dir).where(F.col("tip").isNotNull())
    return grid_counts(b, "total_bill", "tip", 10, "parties").select(
        F.col("total_bill_bin").alias("bill_bin"), F.col("tip_bin"), "parties"
    )


def describe_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric summary of total_bill, tip and size."""
    return describe_numeric(bills(spark, base_dir), ["total_bill", "tip", "size"])


def describe_bills_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric summary of total_bill per day, with exact quartiles."""
    return describe_by_group(bills(spark, base_dir), ["day"], "total_bill")


def bill_median_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median total bill per day."""
    by_day = describe_by_group(bills(spark, base_dir), ["day"], "total_bill")
    return by_day.select("day", F.col("count").alias("n"), F.col("q50").alias("median"))


def bill_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each ordered pair of total_bill, tip and size."""
    return correlation_matrix(bills(spark, base_dir), ["total_bill", "tip", "size"])


#: Amount bands of ``bill_size_bands``: (name, lower bound inclusive, upper bound exclusive).
BANDS = [("under_10", None, 10.0), ("10_to_20", 10.0, 20.0), ("20_to_30", 20.0, 30.0), ("30_plus", 30.0, None)]


def bill_size_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills per fixed amount band; every band listed, counted in one pass."""
    b = bills(spark, base_dir)
    x = F.col("total_bill")

    def member(lo, hi):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= lo)
        if hi is not None:
            cond = cond & (x < hi)
        return cond

    wide = b.agg(*[F.count_if(member(lo, hi)).alias(f"b{i}") for i, (_, lo, hi) in enumerate(BANDS)])
    entries = F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"b{i}").cast("long").alias("parties"))
                        for i, (name, _, _) in enumerate(BANDS)])
    return wide.select(F.inline(entries))



# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over a view named ``bills``; tests
# compare each job with them.

DAY_TIME_PIVOT_SQL = """
WITH d AS (SELECT DISTINCT day FROM bills), t AS (SELECT DISTINCT time FROM bills),
g AS (SELECT day, time, sum(total_bill) AS total, count(*) AS parties FROM bills GROUP BY day, time)
SELECT d.day, t.time, g.total, coalesce(g.parties, 0)::BIGINT AS parties
FROM d CROSS JOIN t LEFT JOIN g ON g.day = d.day AND g.time = t.time
"""

TIP_PER_GUEST_SQL = """
SELECT day, time, sum(tip) AS tips, sum(size)::BIGINT AS guests,
       sum(tip) / nullif(sum(size), 0) AS tip_per_guest
FROM bills WHERE tip IS NOT NULL GROUP BY day, time
"""

BEST_DAY_BY_TIPS_SQL = """
(SELECT 'day' AS grain, day, NULL::VARCHAR AS time, sum(tip) AS tips
 FROM bills WHERE tip IS NOT NULL GROUP BY day ORDER BY tips DESC, day LIMIT 1)
UNION ALL
(SELECT 'day_time' AS grain, day, time, sum(tip) AS tips
 FROM bills WHERE tip IS NOT NULL GROUP BY day, time ORDER BY tips DESC, day, time LIMIT 1)
"""

TIP_RATE_BY_GROUP_SQL = """
SELECT sex, smoker, count(*) AS parties,
       avg(CASE WHEN tip IS NOT NULL AND total_bill <> 0 THEN tip * 100.0 / total_bill END) AS mean_tip_pct
FROM bills GROUP BY sex, smoker
"""

BILL_DUMMIES_SQL = """
SELECT total_bill, tip, size,
       coalesce(sex = 'Male', false)::INT AS sex_Male, coalesce(smoker = 'Yes', false)::INT AS smoker_Yes,
       coalesce(day = 'Sat', false)::INT AS day_Sat, coalesce(day = 'Sun', false)::INT AS day_Sun,
       coalesce(day = 'Thur', false)::INT AS day_Thur, coalesce(time = 'Lunch', false)::INT AS time_Lunch
FROM bills
"""

BILL_HISTOGRAM_SQL = """
WITH s AS (SELECT min(total_bill) AS a, max(total_bill) AS b FROM bills),
e AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM s),
edges AS (SELECT i, CASE WHEN i = 10 THEN hi ELSE i * ((hi - lo) / 10.0) + lo END AS edge
          FROM e, range(0, 11) r(i)),
binned AS (SELECT (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 9 AND x.total_bill >= edge) AS bin
           FROM bills x WHERE total_bill IS NOT NULL)
SELECT l.i::INT AS bin, l.edge AS lo, h.edge AS hi, (SELECT count(*) FROM binned WHERE binned.bin = l.i) AS parties
FROM edges l JOIN edges h ON h.i = l.i + 1
"""

TIP_MEAN_INTERVAL_SQL = """
SELECT day, count(*) AS n, avg(tip) AS mean, stddev_samp(tip) AS std,
       avg(tip) - 1.96 * stddev_samp(tip) / sqrt(count(*)) AS ci_low,
       avg(tip) + 1.96 * stddev_samp(tip) / sqrt(count(*)) AS ci_high
FROM bills WHERE tip IS NOT NULL GROUP BY day
"""

DESCRIBE_BILLS_SQL = """
SELECT 'total_bill' AS "column", count(total_bill) AS count, avg(total_bill) AS mean, stddev_samp(total_bill) AS std,
       min(total_bill) AS min, quantile_cont(total_bill, 0.25) AS q25, quantile_cont(total_bill, 0.5) AS q50,
       quantile_cont(total_bill, 0.75) AS q75, max(total_bill) AS max FROM bills
UNION ALL
SELECT 'tip', count(tip), avg(tip), stddev_samp(tip), min(tip), quantile_cont(tip, 0.25), quantile_cont(tip, 0.5),
       quantile_cont(tip, 0.75), max(tip) FROM bills
UNION ALL
SELECT 'size', count(size), avg(size), stddev_samp(size), min(size)::DOUBLE, quantile_cont(size::DOUBLE, 0.25),
       quantile_cont(size::DOUBLE, 0.5), quantile_cont(size::DOUBLE, 0.75), max(size)::DOUBLE FROM bills
"""

DESCRIBE_BILLS_BY_DAY_SQL = """
SELECT day, count(total_bill) AS count, avg(total_bill) AS mean, stddev_samp(total_bill) AS std, min(total_bill) AS min,
       quantile_cont(total_bill, 0.25) AS q25, quantile_cont(total_bill, 0.5) AS q50,
       quantile_cont(total_bill, 0.75) AS q75, max(total_bill) AS max
FROM bills GROUP BY day
"""

BILL_MEDIAN_BY_DAY_SQL = """
SELECT day, count(*) AS n, quantile_cont(total_bill, 0.5) AS median FROM bills GROUP BY day
"""

BILL_CORRELATION_SQL = """
WITH v AS (SELECT total_bill AS a, tip AS b, size::DOUBLE AS c FROM bills),
p AS (
  SELECT 'total_bill' AS var_a, 'tip' AS var_b, corr(a, b) AS r FROM v WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL SELECT 'total_bill', 'size', corr(a, c) FROM v WHERE a IS NOT NULL AND c IS NOT NULL
  UNION ALL SELECT 'tip', 'size', corr(b, c) FROM v WHERE b IS NOT NULL AND c IS NOT NULL),
d AS (
  SELECT 'total_bill' AS var_a, CASE WHEN stddev_samp(a) > 0 THEN 1.0 END AS r FROM v
  UNION ALL SELECT 'tip', CASE WHEN stddev_samp(b) > 0 THEN 1.0 END FROM v
  UNION ALL SELECT 'size', CASE WHEN stddev_samp(c) > 0 THEN 1.0 END FROM v)
SELECT var_a, var_b, r AS corr FROM p
UNION ALL SELECT var_b, var_a, r FROM p
UNION ALL SELECT var_a, var_a, r::DOUBLE FROM d
"""

BILL_SIZE_BANDS_SQL = """
SELECT 'under_10' AS band, count_if(total_bill < 10)::BIGINT AS parties FROM bills
UNION ALL SELECT '10_to_20', count_if(total_bill >= 10 AND total_bill < 20) FROM bills
UNION ALL SELECT '20_to_30', count_if(total_bill >= 20 AND total_bill < 30) FROM bills
UNION ALL SELECT '30_plus', count_if(total_bill >= 30) FROM bills
"""

BILL_TIP_GRID_SQL = """
WITH b AS (SELECT total_bill AS x, tip AS y FROM bills WHERE tip IS NOT NULL AND total_bill IS NOT NULL),
s AS (SELECT min(x) AS xa, max(x) AS xb, min(y) AS ya, max(y) AS yb FROM b),
e AS (SELECT CASE WHEN xa = xb THEN xa - 0.5 ELSE xa END AS xlo, CASE WHEN xa = xb THEN xb + 0.5 ELSE xb END AS xhi,
             CASE WHEN ya = yb THEN ya - 0.5 ELSE ya END AS ylo, CASE WHEN ya = yb THEN yb + 0.5 ELSE yb END AS yhi FROM s),
xe AS (SELECT i, i * ((xhi - xlo) / 10.0) + xlo AS edge FROM e, range(1, 10) r(i)),
ye AS (SELECT i, i * ((yhi - ylo) / 10.0) + ylo AS edge FROM e, range(1, 10) r(i)),
cells AS (SELECT (SELECT count(*) FROM xe WHERE b.x >= xe.edge)::INT AS bill_bin,
                 (SELECT count(*) FROM ye WHERE b.y >= ye.edge)::INT AS tip_bin FROM b)
SELECT bill_bin, tip_bin, count(*) AS parties FROM cells GROUP BY bill_bin, tip_bin
"""
