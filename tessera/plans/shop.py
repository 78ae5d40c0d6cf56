"""Web-shop jobs: typed sales table, order values, monthly mixes, customers.

Inputs are the order headers (``shop_orders``) and order lines
(``order_details``).  Raw feeds repeat some rows, so every job first drops
exact copies.  Dates arrive as ``dd-MM-yyyy`` text and profits as accounting
text, where ``(123)`` means -123.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import accounting_amount, norm_name, parse_date, round_half_even, safe_div
from tessera.functions.hashing import keyed_digest
from tessera.functions.text import mask_start, strip_space
from tessera.operators.aggregate import per_distinct, top_k
from tessera.operators.calendar import month_calendar, month_start, resample_monthly
from tessera.operators.distribution import correlation_matrix, zscore
from tessera.operators.profile import describe_text, distinct_counts
from tessera.operators.reshape import level_set, pivot_long
from tessera.operators.sets import membership, set_except, set_intersect, set_union
from tessera.session import cut_lineage, run_dir
from tessera.sources.tables import read_table, write_parquet

ORDER_DATE_FORMAT = "dd-MM-yyyy"

SALES_COLUMNS = [
    "order_id", "order_date", "customer_name", "state", "city",
    "amount", "profit", "quantity", "category", "sub_category",
]


# ------------------------------------------------------------------ inputs
def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order headers with a parsed date (null when the text does not parse)."""
    return read_table(spark, base_dir, "shop_orders").dropDuplicates().withColumn(
        "order_day", parse_date("order_date", ORDER_DATE_FORMAT)
    )


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order lines as stored."""
    return read_table(spark, base_dir, "order_details").dropDuplicates()


def sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to their dated order; the typed sales rows.

    Both sides are de-duplicated before the join and the join key is the raw
    order id, so each line appears once per order row carrying its id.
    """
    o = orders(spark, base_dir).where(F.col("order_day").isNotNull())
    return lines(spark, base_dir).join(o, "order_id").select(
        "order_id",
        F.col("order_day").alias("order_date"),
        strip_space("customer_name").alias("customer_name"),
        "state", "city", "amount",
        accounting_amount("profit").alias("profit"),
        "quantity", "category", "sub_category",
    )


# --------------------------------------------------------------- ingestion
def shop_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed sales table, partitioned by order month, and a quarantine.

    Lines whose order is missing (or has no parsable date) go to the
    quarantine with a reason.  Returns the sales table as read back.
    """
    out = run_dir(spark, "shop_ingest")
    o = orders(spark, base_dir).where(F.col("order_day").isNotNull()).select("order_id")
    orphans = lines(spark, base_dir).join(o, "order_id", "left_anti").withColumn(
        "reason", F.lit("order_missing")
    )
    write_parquet(orphans, f"{out}/quarantine")
    sales = sales_lines(spark, base_dir).withColumn(
        "order_month", F.date_format("order_date", "yyyy-MM")
    )
    write_parquet(sales, f"{out}/sales", partition_by=["order_month"])
    return spark.read.parquet(f"{out}/sales").select(*SALES_COLUMNS)


# ------------------------------------------------------------- order values
def order_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id in the lines: distinct lines, amount (0 when all null) and quantity."""
    return lines(spark, base_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        F.sum("quantity").alias("quantity"),
    )


def order_value_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard score of each order's amount against all orders (population deviation)."""
    vals = order_values(spark, base_dir).select("order_id", "amount")
    return zscore(vals, "amount").select("order_id", "amount", "z")


def order_quantity_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: sorted quantities, first three, distinct values, size, min, max, mean.

    An order has a handful of lines, so collecting its quantities is bounded.
    """
    q = lines(spark, base_dir).groupBy("order_id").agg(
        F.array_sort(F.collect_list("quantity")).alias("quantities")
    )
    return q.select(
        "order_id", "quantities",
        F.slice("quantities", 1, 3).alias("first3"),
        F.array_distinct("quantities").alias("distinct_quantities"),
        F.size("quantities").alias("n"),
        F.array_min("quantities").alias("min"),
        F.array_max("quantities").alias("max"),
        (F.aggregate("quantities", F.lit(0.0), lambda acc, x: acc + x) / F.size("quantities")).alias("mean"),
    )


def category_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, quantity, lines and orders per (category, sub-category).

    ``amount_per_order`` is revenue divided by distinct orders, rounded half to
    even: the figure is revenue per order, not a unit price.
    """
    g = lines(spark, base_dir).groupBy("category", "sub_category").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    return g.withColumn("amount_per_order", per_distinct(F.col("amount"), F.col("orders")))


def profit_amount_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among amount, cleaned profit and quantity, with pair counts."""
    df = lines(spark, base_dir).select(
        "amount", accounting_amount("profit").cast("double").alias("profit"), "quantity"
    )
    return correlation_matrix(df, ["amount", "profit", "quantity"], with_pairs=True)


def distinct_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values per order-line column, a missing value counted as one value."""
    cols = ["order_id", "amount", "profit", "quantity", "category", "sub_category"]
    return distinct_counts(read_table(spark, base_dir, "order_details"), cols)


def describe_orders_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, unique, top and freq of each order-header text column, raw rows."""
    cols = ["order_id", "order_date", "customer_name", "state", "city"]
    return describe_text(read_table(spark, base_dir, "shop_orders"), cols)


# --------------------------------------------------------------- monthly
def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of sub-categories in the same orders, with the pair's support and lift."""
    baskets = read_table(spark, base_dir, "order_details").groupBy("order_id").agg(F.collect_set("sub_category").alias("held"))
    total = baskets.select(F.count(F.lit(1))).scalar()
    holding = baskets.select(F.explode("held").alias("one")).groupBy("one").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.select(F.explode("held").alias("first"), "held")
    pairs = pairs.select("first", F.explode(F.filter("held", lambda other: other > F.col("first"))).alias("second"))
    pairs = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("first", "second"):
        pairs = pairs.join(holding.select(F.col("one").alias(side), F.col("n").alias(f"{side}_orders")), side)
    lift = F.col("orders") * total / (F.col("first_orders") * F.col("second_orders"))
    return pairs.select("first", "second", "orders", (F.col("orders") / total).alias("support"), lift.alias("lift"))


def shared_orders_export(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Write the orders for outsiders: masked order ids, pseudonyms instead of customers, months instead of days.

    Customers keep their pseudonyms as long as ``secret`` stays the same.  Without one, the
    setting ``spark.tessera.pseudonym.secret`` is used, and without that a random one, so
    that every export has pseudonyms of its own.  Spark's event log shows plans and with
    them the key: keep it as safe as the names.
    """
    secret = secret or spark.conf.get("spark.tessera.pseudonym.secret", None) or secrets.token_hex()
    per_order = sales_lines(spark, base_dir).groupBy("order_id").agg(
        F.min("customer_name").alias("customer_name"), F.min("order_date").alias("order_date"), F.min("state").alias("state"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("quantity", "amount")],
    )
    shared = per_order.select(
        mask_start("order_id", 3).alias("order_ref"),
        keyed_digest(norm_name("customer_name"), secret).alias("customer_code"),
        month_start("order_date").alias("order_month"),
        "state", "quantity", "amount",
    )
    path = f"{run_dir(spark, 'shared_orders')}/orders"
    write_parquet(shared, path)
    return spark.read.parquet(path)


def monthly_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per year and month, for months that have any."""
    day = parse_date("order_date", ORDER_DATE_FORMAT)
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", day.alias("day")).where("day is not null")
    return orders.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count_distinct("order_id").alias("orders")
    )


def monthly_category_mix(spark: SparkSession, base_dir: str, write: bool = True) -> DataFrame:
    """Monthly quantity per category, the month total and each category's share.

    Months run from the first to the last month with a sale, gaps included; a
    category with no sale in a month shows 0.  The categories found in the
    sales become pivot levels, the month calendar is
    joined to the pivoted months, and the table is returned long.
    """
    # The join and the (month, category) aggregate run once; the result is
    # small (months x categories) and is checkpointed, so the category list,
    # the calendar bounds and the pivot all read it instead of the sales.
    monthly_raw = cut_lineage(
        sales_lines(spark, base_dir).groupBy(month_start("order_date").alias("month"), "category").agg(
            F.sum("quantity").alias("quantity")
        )
    )
    levels = level_set(monthly_raw, "category")
    monthly = pivot_long(monthly_raw, ["month"], "category", {"quantity": F.sum("quantity")}, levels)
    cal = month_calendar(monthly_raw, "month")
    cells = cal.join(monthly, "month", "left")
    # Calendar months without sales have no pivot row: give them every level.
    cells = cells.withColumn("levels", levels).select(
        "month",
        F.when(F.col("category").isNull(), F.col("levels")).otherwise(F.array("category")).alias("cats"),
        "quantity",
    ).select("month", F.explode("cats").alias("category"), F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"))
    totals = cells.groupBy("month").agg(F.sum("quantity").alias("month_total"))
    report = cells.join(totals, "month").select(
        "month", "category", "quantity", F.col("month_total").cast("long").alias("month_total"),
        round_half_even(safe_div(F.col("quantity") * 100.0, F.col("month_total")), 2).alias("pct"),
    )
    if not write:
        return report
    out = run_dir(spark, "monthly_category_mix")
    write_parquet(report, out)
    return spark.read.parquet(out)


def monthly_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers (stripped, case-folded names) per calendar month; empty months 0."""
    o = orders(spark, base_dir).where(F.col("order_day").isNotNull()).select(
        month_start("order_day").alias("month"), norm_name("customer_name").alias("customer")
    )
    counts = o.groupBy("month").agg(F.count_distinct("customer").alias("customers"))
    return month_calendar(o, "month").join(counts, "month", "left").select(
        "month", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def monthly_amount_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales amount and lines per month, labelled by the month's last day; empty months 0."""
    s = sales_lines(spark, base_dir)
    return resample_monthly(
        s, "order_date", {"amount": F.sum("amount"), "lines": F.count(F.lit(1))},
        fill={"amount": 0, "lines": 0}, label="end",
    ).select("month_end", F.col("amount").cast("long"), F.col("lines").cast("long"))


# --------------------------------------------------------------- customers
def top_customers_in_year(spark: SparkSession, base_dir: str, year: int = 2018, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest order amount in ``year``.

    The year is a date range on the parsed order date, so it can prune early.
    """
    s = sales_lines(spark, base_dir).where(
        (F.col("order_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date"))
    ).select(norm_name("customer_name").alias("customer"), "amount").where(F.col("customer").isNotNull())
    totals = s.groupBy("customer").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    ranked = top_k(totals, [F.desc("amount"), F.asc("customer")], k)
    return ranked.select(F.col("rank").cast("int"), "customer", F.col("amount").cast("long"))


def customer_year_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, whether they ordered in 2018 and in 2019.

    Union, intersection and the two differences are filters on the two flags.
    """
    o = orders(spark, base_dir).where(F.col("order_day").isNotNull()).select(
        norm_name("customer_name").alias("customer"), F.year("order_day").alias("year")
    ).where(F.col("customer").isNotNull() & F.col("year").isin(2018, 2019))
    return membership(o, "customer", "year", {"in_2018": 2018, "in_2019": 2019})


def _customers_in(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    """Distinct normalised customers with a dated order in ``year``."""
    o = orders(spark, base_dir)
    return o.where(
        (o.order_day >= F.lit(f"{year}-01-01").cast("date")) & (o.order_day < F.lit(f"{year + 1}-01-01").cast("date"))
    ).select(norm_name("customer_name").alias("customer")).where(F.col("customer").isNotNull())


def customers_both_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who ordered in 2018 and again in 2019 (set intersection)."""
    return set_intersect(_customers_in(spark, base_dir, 2018), _customers_in(spark, base_dir, 2019))


def customers_either_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who ordered in 2018 or in 2019 (set union)."""
    return set_union(_customers_in(spark, base_dir, 2018), _customers_in(spark, base_dir, 2019))


def customers_lost_after_2018(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who ordered in 2018 but not in 2019 (set difference)."""
    return set_except(_customers_in(spark, base_dir, 2018), _customers_in(spark, base_dir, 2019))


def customer_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings and distinct orders per normalised (stripped, lower-case) name."""
    o = orders(spark, base_dir).select(
        "customer_name", "order_id", norm_name("customer_name").alias("customer")
    ).where(F.col("customer").isNotNull())
    return o.groupBy("customer").agg(
        F.count_distinct("customer_name").alias("spellings"),
        F.count_distinct("order_id").alias("orders"),
    )


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over views named after the tables.

_SALES_CTE = """
o AS (SELECT order_id, try_strptime(order_date, '%d-%m-%Y')::DATE AS d, customer_name
      FROM (SELECT DISTINCT * FROM shop_orders)),
l AS (SELECT DISTINCT * FROM order_details),
s AS (SELECT l.*, o.d, o.customer_name FROM l JOIN o USING (order_id) WHERE o.d IS NOT NULL)
"""

ORDER_VALUES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT order_id, count(*) AS lines, coalesce(sum(amount), 0)::BIGINT AS amount, sum(quantity)::BIGINT AS quantity
FROM l GROUP BY order_id
"""

CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT category, sub_category, coalesce(sum(amount), 0)::BIGINT AS amount, sum(quantity)::BIGINT AS quantity,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       round_even(coalesce(sum(amount), 0)::DOUBLE / count(DISTINCT order_id), 0)::BIGINT AS amount_per_order
FROM l GROUP BY category, sub_category
"""

ORDER_VALUE_ZSCORES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
v AS (SELECT order_id, coalesce(sum(amount), 0)::BIGINT AS amount FROM l GROUP BY order_id),
m AS (SELECT avg(amount) AS mu, stddev_pop(amount) AS sd FROM v)
SELECT order_id, amount, CASE WHEN sd = 0 THEN NULL ELSE (amount - mu) / sd END AS z FROM v, m
"""

MONTHLY_CATEGORY_MIX_SQL = """
WITH """ + _SALES_CTE + """,
m AS (SELECT date_trunc('month', d)::DATE AS month, category, quantity FROM s),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month),
cats AS (SELECT DISTINCT category FROM m),
q AS (SELECT month, category, sum(quantity) AS quantity FROM m GROUP BY month, category),
cells AS (SELECT cal.month, cats.category, coalesce(q.quantity, 0) AS quantity
          FROM cal CROSS JOIN cats LEFT JOIN q ON q.month = cal.month AND q.category = cats.category),
t AS (SELECT month, sum(quantity) AS month_total FROM cells GROUP BY month)
SELECT month, category, quantity::BIGINT AS quantity, month_total::BIGINT AS month_total,
       CASE WHEN month_total = 0 THEN NULL
            ELSE round_even((quantity::DOUBLE * 100.0 / month_total::DOUBLE) * 100.0, 0) / 100.0 END AS pct
FROM cells JOIN t USING (month)
"""

MONTHLY_DISTINCT_CUSTOMERS_SQL = """
WITH o AS (SELECT try_strptime(order_date, '%d-%m-%Y')::DATE AS d,
                  nullif(lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')), '') AS customer
           FROM (SELECT DISTINCT * FROM shop_orders)),
p AS (SELECT date_trunc('month', d)::DATE AS month, customer FROM o WHERE d IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM p), (SELECT max(month) FROM p), INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT month, count(DISTINCT customer) AS customers FROM p GROUP BY month)
SELECT cal.month, coalesce(c.customers, 0)::BIGINT AS customers FROM cal LEFT JOIN c USING (month)
"""

MONTHLY_AMOUNT_MONTH_END_SQL = """
WITH """ + _SALES_CTE + """,
m AS (SELECT date_trunc('month', d)::DATE AS month, amount FROM s),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month),
a AS (SELECT month, sum(amount) AS amount, count(*) AS lines FROM m GROUP BY month)
SELECT last_day(cal.month) AS month_end, coalesce(a.amount, 0)::BIGINT AS amount, coalesce(a.lines, 0)::BIGINT AS lines
FROM cal LEFT JOIN a USING (month)
"""

TOP_CUSTOMERS_2018_SQL = """
WITH """ + _SALES_CTE + """,
c AS (SELECT nullif(lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')), '') AS customer, amount
      FROM s WHERE d >= DATE '2018-01-01' AND d < DATE '2019-01-01'),
t AS (SELECT customer, coalesce(sum(amount), 0)::BIGINT AS amount FROM c WHERE customer IS NOT NULL GROUP BY customer)
SELECT rank::INT AS rank, customer, amount FROM (
  SELECT row_number() OVER (ORDER BY amount DESC, customer) AS rank, customer, amount FROM t) WHERE rank <= 5
"""

CUSTOMER_YEAR_SETS_SQL = """
WITH o AS (SELECT year(try_strptime(order_date, '%d-%m-%Y')) AS y,
                  nullif(lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')), '') AS customer
           FROM shop_orders)
SELECT customer, bool_or(y = 2018) AS in_2018, bool_or(y = 2019) AS in_2019
FROM o WHERE customer IS NOT NULL AND y IN (2018, 2019) GROUP BY customer
"""

CUSTOMER_NAME_VARIANTS_SQL = """
WITH o AS (SELECT customer_name, order_id,
                  nullif(lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')), '') AS customer
           FROM (SELECT DISTINCT * FROM shop_orders))
SELECT customer, count(DISTINCT customer_name) AS spellings, count(DISTINCT order_id) AS orders
FROM o WHERE customer IS NOT NULL GROUP BY customer
"""

DISTINCT_COUNTS_SQL = """
SELECT 'order_id' AS "column", (count(DISTINCT order_id) + max((order_id IS NULL)::INT))::BIGINT AS "distinct",
       bool_or(order_id IS NULL) AS has_null FROM order_details
UNION ALL SELECT 'amount', count(DISTINCT amount) + max((amount IS NULL)::INT), bool_or(amount IS NULL) FROM order_details
UNION ALL SELECT 'profit', count(DISTINCT profit) + max((profit IS NULL)::INT), bool_or(profit IS NULL) FROM order_details
UNION ALL SELECT 'quantity', count(DISTINCT quantity) + max((quantity IS NULL)::INT), bool_or(quantity IS NULL) FROM order_details
UNION ALL SELECT 'category', count(DISTINCT category) + max((category IS NULL)::INT), bool_or(category IS NULL) FROM order_details
UNION ALL SELECT 'sub_category', count(DISTINCT sub_category) + max((sub_category IS NULL)::INT), bool_or(sub_category IS NULL) FROM order_details
"""

DESCRIBE_ORDERS_TEXT_SQL = """
WITH u AS (
  SELECT 0 AS pos, 'order_id' AS "column", order_id AS value FROM shop_orders
  UNION ALL SELECT 1, 'order_date', order_date FROM shop_orders
  UNION ALL SELECT 2, 'customer_name', customer_name FROM shop_orders
  UNION ALL SELECT 3, 'state', state FROM shop_orders
  UNION ALL SELECT 4, 'city', city FROM shop_orders),
c AS (SELECT pos, "column", value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS k FROM c)
SELECT "column", sum(n)::BIGINT AS count, count(*) AS "unique", max(CASE WHEN k = 1 THEN value END) AS top,
       max(CASE WHEN k = 1 THEN n END)::BIGINT AS freq
FROM r GROUP BY "column"
"""

_YEAR_CUSTOMERS = """
WITH c AS (SELECT DISTINCT year(try_strptime(order_date, '%d-%m-%Y')) AS y,
                  nullif(lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')), '') AS customer
           FROM shop_orders),
a AS (SELECT customer FROM c WHERE y = 2018 AND customer IS NOT NULL),
b AS (SELECT customer FROM c WHERE y = 2019 AND customer IS NOT NULL)
"""

CUSTOMERS_BOTH_YEARS_SQL = _YEAR_CUSTOMERS + "SELECT customer FROM a INTERSECT SELECT customer FROM b"
CUSTOMERS_EITHER_YEAR_SQL = _YEAR_CUSTOMERS + "SELECT customer FROM a UNION SELECT customer FROM b"
CUSTOMERS_LOST_AFTER_2018_SQL = _YEAR_CUSTOMERS + "SELECT customer FROM a EXCEPT SELECT customer FROM b"

ORDER_QUANTITY_ARRAYS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT order_id, list_sort(list(quantity)) AS quantities, list_sort(list(quantity))[1:3] AS first3,
       list_sort(list(DISTINCT quantity)) AS distinct_quantities, count(quantity)::INT AS n,
       min(quantity) AS min, max(quantity) AS max, avg(quantity) AS mean
FROM l GROUP BY order_id
"""

_PROFIT = """CASE WHEN regexp_full_match(p, '\\((\\d+)\\)') THEN -(regexp_extract(p, '\\((\\d+)\\)', 1)::DECIMAL(18,2))
            WHEN regexp_full_match(p, '-(\\d+)') THEN -(regexp_extract(p, '-(\\d+)', 1)::DECIMAL(18,2))
            WHEN regexp_full_match(p, '(\\d+)') THEN regexp_extract(p, '(\\d+)', 1)::DECIMAL(18,2) END"""

SALES_TABLE_SQL = """
WITH o AS (SELECT order_id, try_strptime(order_date, '%d-%m-%Y')::DATE AS d, customer_name, state, city
           FROM (SELECT DISTINCT * FROM shop_orders)),
l AS (SELECT *, regexp_replace(profit, '^\\s+|\\s+$', '', 'g') AS p FROM (SELECT DISTINCT * FROM order_details))
SELECT l.order_id, o.d AS order_date, regexp_replace(o.customer_name, '^\\s+|\\s+$', '', 'g') AS customer_name,
       o.state, o.city, l.amount, """ + _PROFIT + """ AS profit, l.quantity, l.category, l.sub_category
FROM l JOIN o USING (order_id) WHERE o.d IS NOT NULL
"""

PROFIT_AMOUNT_CORRELATION_SQL = """
WITH s AS (SELECT *, regexp_replace(profit, '^\\s+|\\s+$', '', 'g') AS p FROM (SELECT DISTINCT * FROM order_details)),
l AS (SELECT amount::DOUBLE AS a, (""" + _PROFIT + """)::DOUBLE AS b, quantity::DOUBLE AS c FROM s),
p AS (
  SELECT 'amount' AS var_a, 'profit' AS var_b, corr(a, b) AS r, count(*) AS n,
         stddev_samp(a) AS sa, stddev_samp(b) AS sb FROM l WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL SELECT 'amount', 'quantity', corr(a, c), count(*), stddev_samp(a), stddev_samp(c)
            FROM l WHERE a IS NOT NULL AND c IS NOT NULL
  UNION ALL SELECT 'profit', 'quantity', corr(b, c), count(*), stddev_samp(b), stddev_samp(c)
            FROM l WHERE b IS NOT NULL AND c IS NOT NULL),
d AS (
  SELECT 'amount' AS var_a, count(a) AS n, stddev_samp(a) AS s FROM l
  UNION ALL SELECT 'profit', count(b), stddev_samp(b) FROM l
  UNION ALL SELECT 'quantity', count(c), stddev_samp(c) FROM l),
pc AS (SELECT var_a, var_b, CASE WHEN sa > 0 AND sb > 0 THEN greatest(-1.0, least(1.0, r)) END AS corr, n FROM p)
SELECT var_a, var_b, corr, n AS pairs FROM pc
UNION ALL SELECT var_b, var_a, corr, n FROM pc
UNION ALL SELECT var_a, var_a, CASE WHEN s > 0 THEN 1.0 END, n FROM d
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, sub_category AS s FROM order_details),
t AS (SELECT count(DISTINCT order_id) AS n FROM h), c AS (SELECT s, count(*) AS n FROM h GROUP BY s)
SELECT a.s AS first, b.s AS second, count(*) AS orders, count(*) / any_value(t.n) AS support,
       count(*) * any_value(t.n) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.s < b.s JOIN c ca ON ca.s = a.s JOIN c cb ON cb.s = b.s CROSS JOIN t
GROUP BY a.s, b.s
"""
