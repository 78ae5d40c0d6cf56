"""Reports over visitors, clicks, orders and newly added ratings, and state that follows its inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import functions as F
from tessera.plans import bills, ratings, shop, web
from tessera.session import stable_dir
from tessera.sources.csv_io import read_csv, write_csv


def test_events_with_scroll_counts(spark, sf0001):
    raw = web.raw_params(spark, sf0001).select(*web.EVENT_KEY).distinct().toPandas()
    scrolls = raw[raw.event_name == "scroll"].groupby("user_pseudo_id").size()
    found = web.events_with_scroll_counts(spark, sf0001).toPandas()
    assert len(found) == len(raw)
    expected = found.user_pseudo_id.map(scrolls)
    assert ((found.scroll_count == expected) | (found.scroll_count.isna() & expected.isna())).all()


def test_click_audience_adds_up(spark, sf0001):
    found = web.click_audience(spark, sf0001).toPandas()
    clicks = web.events(web.raw_params(spark, sf0001), ["click"]).count()
    totals = found.groupby("dimension")[["clicks", "share"]].sum()
    assert (totals["clicks"] == clicks).all() and np.allclose(totals["share"], 1)


def test_monthly_order_counts_lists_observed_months(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id", "order_date").toPandas().drop_duplicates("order_id")
    expected = orders.order_date.str[3:].value_counts()
    found = {f"{r.month:02d}-{r.year}": r.orders for r in shop.monthly_order_counts(spark, sf001).collect()}
    assert found == expected.to_dict() and "11-2018" not in found


def test_newest_ratings(spark, sf0001):
    order = ["rated_at", "user_id", "movie_id", "rating", "source"]
    every = ratings.rating_events(spark, sf0001).select(order).toPandas().sort_values(order).tail(5)
    found = ratings.newest_ratings(spark, sf0001).toPandas().sort_values("position")
    assert found["position"].tolist() == [1, 2, 3, 4, 5]
    assert found[order].to_numpy().tolist() == every.to_numpy().tolist()


def test_bill_fits_match_numpy(spark, sf001):
    coded = bills.bill_dummies(spark, sf001).toPandas()
    design = np.column_stack([np.ones(len(coded)), coded[bills.DUMMIES].to_numpy(float)])
    found = bills.ols_coefficients(spark, sf001).toPandas()
    model = found[found.iloc[:, 0] == "total_bill"]
    expected, *_ = np.linalg.lstsq(design, coded["total_bill"].to_numpy(float), rcond=None)
    assert np.allclose(sorted(model["estimate"]), sorted(expected))


def test_csv_keeps_empty_texts_spaces_and_nulls(spark, scratch_dir):
    rows = [(1, "", dt.date(2018, 4, 1)), (2, None, None), (3, "  a, \"b\" ", dt.date(2019, 1, 31)), (4, '""', None)]
    df = spark.createDataFrame(rows, "id long, title string, day date")
    write_csv(df, f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/csv", df.schema).collect()) == rows


def test_state_is_begun_anew_when_an_input_was_replaced(spark, scratch_dir):
    path = f"{scratch_dir}/input"
    spark.range(3).write.parquet(path)
    first = stable_dir(spark, "test", path)
    spark.range(3).write.mode("append").parquet(path)
    assert stable_dir(spark, "test", path) == stable_dir(spark, "test", path) == first
    spark.range(9).withColumn("x", F.lit(1)).write.mode("overwrite").parquet(path)
    assert stable_dir(spark, "test", path) != first


def test_latest_ratings_follow_a_replaced_table(spark, sf0001, scratch_dir):
    for name in ("ratings", "manual_ratings"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    before = ratings.latest_ratings_merge(spark, scratch_dir).count()
    spark.read.parquet(f"{sf0001}/ratings.parquet").where("user_id % 3 = 0").write.mode("overwrite").parquet(f"{scratch_dir}/ratings.parquet")
    after = ratings.latest_ratings_merge(spark, scratch_dir).count()
    assert after < before
    assert after == ratings.rating_events(spark, scratch_dir).select("user_id", "movie_id").distinct().count()


def test_bill_fit_statistics_match_numpy(spark, sf001):
    coded = bills.bill_dummies(spark, sf001).toPandas()
    design = np.column_stack([np.ones(len(coded)), coded[bills.DUMMIES].to_numpy(float)])
    found = {r.response: r for r in bills.ols_fit(spark, sf001).collect()}
    for response in ("tip", "total_bill"):
        known = coded[response].notna().to_numpy()
        x, y = design[known], coded[response].to_numpy(float)[known]
        residual = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
        r2 = 1 - residual / ((y - y.mean()) ** 2).sum()
        k, left = x.shape[1] - 1, len(y) - x.shape[1]
        expected = [len(y), r2, 1 - (1 - r2) * (len(y) - 1) / left, r2 / k / ((1 - r2) / left)]
        r = found[response]
        assert np.allclose([r.n, r.r2, r.adj_r2, r.f_stat], expected)
        assert 0 <= r.f_p_value <= 1


def test_ratings_time_of_day_follows_the_rules_of_its_zone(spark, sf0001):
    epochs = [r.rated_epoch for r in ratings.valid_bulk(spark, sf0001).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone, session in (("Asia/Seoul", "America/New_York"), ("America/New_York", "Asia/Seoul")):
        spark.conf.set("spark.sql.session.timeZone", session)
        found = {(r.weekday, r.hour): r.ratings for r in ratings.ratings_time_of_day(spark, sf0001, zone).collect()}
        times = [dt.datetime.fromtimestamp(e, ZoneInfo(zone)) for e in epochs]
        assert found == Counter((t.isoweekday(), t.hour) for t in times)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_shared_orders_hide_customers_but_keep_them_apart(spark, sf001):
    """The secrets are made up for the test."""
    sales = shop.sales_lines(spark, sf001).toPandas()
    first, again, other = (shop.shared_orders_export(spark, sf001, s).toPandas() for s in ("one", "one", "two"))
    assert list(first.columns) == ["order_ref", "customer_code", "order_month", "state", "quantity", "amount"]
    assert len(first) == sales.order_id.nunique() and first.amount.sum() == sales.amount.sum()
    names = sales.customer_name.str.strip().str.lower()
    assert first.customer_code.nunique() == names[names != ""].nunique()
    assert set(first.customer_code.dropna()) == set(again.customer_code.dropna())
    assert not set(first.customer_code.dropna()) & set(other.customer_code.dropna())
    assert first.order_ref.str.fullmatch(r"\*{5}\d{3}").all() and all(m.day == 1 for m in first.order_month)
