"""Jobs without a SQL statement, checked against brute-force pandas/NumPy on real tables.

The ``odd`` tables (nulls, repeated rows and keys) are used when present, else sf0.01.
"""

from __future__ import annotations

import math
import os
import re
import urllib.parse

import numpy as np
import pandas as pd
import pytest

from tessera.plans import movies, ratings, recommend, shop, web

WS = re.compile(r"^\s+|\s+$")


@pytest.fixture(scope="module")
def odd(data_root):
    for folder in (f"{data_root}/odd", f"{os.path.dirname(data_root)}/odd", f"{data_root}/sf0.01"):
        if os.path.isdir(folder):
            return folder
    pytest.skip("no test tables")


def pq(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def tags_of(g):
    if g is None:
        return set()
    return {t.strip() for t in g.split("|") if t.strip()}


def test_movie_catalogue_build(spark, odd):
    got = {r.movie_id: tuple(r) for r in movies.movie_catalogue_build(spark, odd).collect()}
    m = pq(odd, "movies")
    assert len(got) == len(m)
    for mid, title, genres in m.itertuples(index=False):
        t = title.strip()
        found = re.search(r"\((\d{4})\)\Z", t)
        want = (mid, t, found.group(1) if found and found.group(1).isascii() else "2050", len(tags_of(genres)))
        assert got[mid] == want


def test_multi_hot_and_genre_correlation(spark, odd):
    m = pq(odd, "movies")
    vocab = sorted(set().union(*[tags_of(g) for g in m.genres]))
    rows = multi = movies.multi_hot_genres(spark, odd).collect()
    assert all(r.genres_sorted == vocab for r in rows)
    dense = pd.DataFrame([[int(t in tags_of(g)) for t in vocab] for g in m.genres], columns=vocab)
    by_id = {r.movie_id: r.flags for r in multi}
    for mid, flags in zip(m.movie_id, dense.values.tolist()):
        assert by_id[mid] == flags
    corr = dense.corr()
    got = {(r.genre_a, r.genre_b): r.corr for r in movies.genre_correlation(spark, odd).collect()}
    assert len(got) == len(vocab) ** 2
    for a in vocab:
        for b in vocab:
            want = corr.loc[a, b]
            if math.isnan(want):
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], want, abs_tol=1e-9)


def test_title_tokens(spark, odd):
    got = sorted(tuple(r) for r in movies.title_tokens(spark, odd).collect())
    m = pq(odd, "movies")
    want = sorted((mid, i, tok, len(tok)) for mid, t in zip(m.movie_id, m.title) for i, tok in enumerate(t.split()))
    assert got == want


def test_catalogue_csv_round_trip(spark, odd):
    back = sorted(tuple(r) for r in movies.catalogue_csv_export(spark, odd).collect())
    direct = sorted(tuple(r) for r in movies.clean_catalogue(spark, odd).collect())
    assert back == direct


def valid(r):
    return r is not None and not math.isnan(r) and 0.5 <= r <= 5.0 and r * 2 == math.floor(r * 2)


def test_ratings_ingest_and_latest_merge(spark, odd):
    bulk = pq(odd, "ratings").drop_duplicates()
    manual = pq(odd, "manual_ratings").drop_duplicates()
    ingested = ratings.ratings_ingest(spark, odd).toPandas()
    manual_ok = manual[manual.rating.map(valid)]
    parsed = manual_ok.rated_at.map(lambda s: pd.to_datetime(s.strip(), errors="coerce",
                                                              format="mixed") if isinstance(s, str) else pd.NaT)
    expected_manual = int(parsed.notna().sum())
    assert (ingested.source == "bulk").sum() == bulk.rating.map(valid).sum()
    assert (ingested.source == "manual").sum() == expected_manual
    first = ratings.latest_ratings_merge(spark, odd).toPandas()
    again = ratings.latest_ratings_merge(spark, odd).toPandas()
    key = ["user_id", "movie_id"]
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True))
    ev = ingested.drop(columns="source").drop_duplicates()
    want = ev.sort_values(["rated_at", "rating"]).groupby(key).agg(rating=("rating", "last"), events=("rating", "size"))
    got = first.set_index(key).sort_index()
    assert len(got) == len(want)
    assert (got["rating"] == want.sort_index()["rating"]).all()
    assert (got["events"] == want.sort_index()["events"]).all()


def test_content_based_predictions_brute_force(spark, odd):
    split = recommend.rating_split(spark, odd).toPandas()
    m = pq(odd, "movies")
    tags = {mid: tags_of(g) for mid, g in zip(m.movie_id, m.genres)}
    split = split[split.movie_id.isin(tags)]
    train, test = split[split.split == "train"], split[split.split == "test"]
    g = train.rating.mean()
    prof = {}
    for u, mid, r in zip(train.user_id, train.movie_id, train.rating):
        for t in tags[mid]:
            prof.setdefault((u, t), []).append(r)
    got = recommend.content_based_predictions(spark, odd).toPandas()
    assert len(got) == len(test)
    got = got.groupby(["user_id", "movie_id"]).agg(p=("prediction", "first"), n=("tags_used", "first"))
    for (u, mid), row in got.iterrows():
        scores = [np.mean(prof[(u, t)]) for t in tags[mid] if (u, t) in prof]
        assert row.n == len(scores)
        assert math.isclose(row.p, np.mean(scores) if scores else g, rel_tol=1e-9)
    ev = recommend.content_based_eval(spark, odd).first()
    assert ev.test_rows == len(test) and math.isclose(ev.rmse, math.sqrt(ev.mse))


def test_link_click_report_decodes_like_python(spark, odd):
    p = pq(odd, "web_event_params").drop_duplicates()
    c = p[(p.event_name == "click") & (p.key == "link_url") & p.string_value.notna()]
    c = c[c.string_value.str.contains(web.COURSE_DOMAIN, regex=False)]
    parts = c.string_value.str.split("/")
    c = c.assign(category=parts.str.get(3), raw=parts.str.get(4)).dropna(subset=["category", "raw"])
    c = c.assign(detail=c.raw.map(urllib.parse.unquote))
    want = c.drop_duplicates(["user_pseudo_id", "event_timestamp_kst", "event_name", "category", "detail"]) \
        .groupby(["category", "detail"]).size()
    got = {(r.category, r.detail): r.clicks for r in web.link_click_report(spark, odd).collect()}
    assert got == want.to_dict()


def _events(p):
    return p[["user_pseudo_id", "event_timestamp_kst", "event_name"]].drop_duplicates()


def test_click_to_view_latency_brute_force(spark, odd):
    e = _events(pq(odd, "web_event_params"))
    e = e.assign(ts=pd.to_datetime(e.event_timestamp_kst, format="%Y-%m-%d %H:%M:%S.%f"))
    lats = []
    views = {u: np.sort(g.ts.values) for u, g in e[e.event_name == "page_view"].groupby("user_pseudo_id")}
    for u, t in zip(*[e[e.event_name == "click"][c] for c in ("user_pseudo_id", "ts")]):
        v = views.get(u)
        if v is None:
            continue
        i = np.searchsorted(v, np.datetime64(t), side="right")
        if i < len(v):
            lats.append((v[i] - np.datetime64(t)) / np.timedelta64(1, "us") / 1e6)
    lats = np.array(lats)
    q1, med, q3 = np.percentile(lats, [25, 50, 75])
    got = web.click_to_view_latency(spark, odd).first()
    assert got.clicks == len(lats)
    assert np.allclose([got.q1, got.median, got.q3], [q1, med, q3])
    inside = lats[(lats >= q1 - 1.5 * (q3 - q1)) & (lats <= q3 + 1.5 * (q3 - q1))]
    assert math.isclose(got.low_whisker, inside.min()) and math.isclose(got.high_whisker, inside.max())
    assert got.outliers == len(lats) - len(inside)


def test_user_activity_distribution(spark, odd):
    e = _events(pq(odd, "web_event_params"))
    c = e[e.event_name == "scroll"].groupby("user_pseudo_id").size().values
    want, _ = np.histogram(c, bins=20)
    got = [r.users for r in web.user_activity_distribution(spark, odd).orderBy("bin").collect()]
    assert got == list(want)


def test_engagement_time_box_summary(spark, odd):
    p = pq(odd, "web_event_params")
    p = p[p.event_name == "user_engagement"]
    k = ["user_pseudo_id", "event_timestamp_kst", "event_name"]
    ms = p[(p.key == "engagement_time_msec") & p.int_value.notna()].groupby(k).int_value.min()
    ti = p[(p.key == "page_title") & p.string_value.notna()].groupby(k).string_value.min()
    both = pd.concat([ms, ti], axis=1).dropna()
    got = {r.page_title: r for r in web.engagement_time_box_summary(spark, odd).collect()}
    assert len(got) == both.string_value.nunique()
    for title, g in both.groupby("string_value"):
        q1, med, q3 = np.percentile(g.int_value.astype(float), [25, 50, 75])
        r = got[title]
        assert r.n == len(g) and np.allclose([r.q1, r.median, r.q3], [q1, med, q3])


def test_events_are_folded_and_dealt_to_days_in_one_exchange(spark, odd):
    folded = web.fold_events(web.raw_params(spark, odd))
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(event_timestamp_kst") == 1
    below = plan[plan.index("Exchange"):]
    assert "Aggregate" not in below and "Sort" not in below


def test_web_events_ingest_folds_parameters(spark, odd):
    got = web.web_events_ingest(spark, odd).toPandas()
    p = pq(odd, "web_event_params").drop_duplicates()
    ts = pd.to_datetime(p.event_timestamp_kst, format="%Y-%m-%d %H:%M:%S.%f", errors="coerce")
    ft = pd.to_datetime(p.user_first_touch_timestamp_kst, format="%Y-%m-%d %H:%M:%S.%f", errors="coerce")
    p = p[ts.notna() & ft.notna()]
    assert len(got) == len(p[["user_pseudo_id", "event_timestamp_kst", "event_name"]].drop_duplicates())
    sample = got.head(50)
    for row in sample.itertuples(index=False):
        stamp = row.event_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
        rows = p[(p.user_pseudo_id == row.user_pseudo_id) & (p.event_timestamp_kst == stamp) & (p.event_name == row.event_name)]
        want = {}
        for key, g in rows.groupby("key"):
            vals = [s if s is not None else (str(int(i)) if not pd.isna(i) else None)
                    for s, i in zip(g.string_value, g.int_value)]
            vals = [v for v in vals if v is not None]
            want[key] = min(vals) if vals else None
        assert dict(row.params) == want


def test_approximations_within_bounds(spark, odd):
    exact = {r.event_date: r.users for r in web.daily_active_users(spark, odd).collect()}
    approx = {r.event_date: r.users_approx for r in web.approx_daily_users(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    r = pq(odd, "ratings").drop_duplicates()
    vals = np.sort(r.rating[r.rating.map(valid)].values)
    n = len(vals)
    for row in ratings.approx_rating_quantiles(spark, odd).collect():
        assert (vals <= row.value).sum() >= (row.q - 0.01) * n
        assert (vals >= row.value).sum() >= (1 - row.q - 0.01) * n


def test_shop_ingest_and_quantity_arrays(spark, odd):
    sales = shop.shop_ingest(spark, odd).toPandas()
    o = pq(odd, "shop_orders").drop_duplicates()
    o = o[pd.to_datetime(o.order_date, format="%d-%m-%Y", errors="coerce").notna()]
    d = pq(odd, "order_details").drop_duplicates()
    assert len(sales) == len(d.merge(o, on="order_id"))
    assert (sales.customer_name.dropna() == sales.customer_name.dropna().str.strip()).all()
    arrays = {r.order_id: r for r in shop.order_quantity_arrays(spark, odd).collect()}
    for oid, g in d.groupby("order_id"):
        q = sorted(g.quantity.tolist())
        r = arrays[oid]
        assert r.quantities == q and r.first3 == q[:3] and r.distinct_quantities == sorted(set(q))
        assert (r.n, r.min, r.max) == (len(q), q[0], q[-1]) and math.isclose(r.mean, np.mean(q))


def test_profit_correlation_uses_cleaned_profit(spark, odd):
    d = pq(odd, "order_details").drop_duplicates()

    def clean(s):
        if s is None:
            return None
        s = s.strip()
        m = re.fullmatch(r"\((\d+)\)|-(\d+)|(\d+)", s)
        if not m:
            return None
        return -float(m.group(1) or m.group(2)) if (m.group(1) or m.group(2)) else float(m.group(3))

    d = d.assign(p=d.profit.map(clean))
    got = {(r.var_a, r.var_b): r for r in shop.profit_amount_correlation(spark, odd).collect()}
    both = d[["amount", "p"]].dropna()
    assert got[("amount", "profit")].pairs == len(both)
    assert math.isclose(got[("amount", "profit")].corr, both.amount.astype(float).corr(both.p), rel_tol=1e-9)


def test_latest_ratings_upsert_rewrites_only_touched_buckets(spark, odd, scratch_dir):
    from datetime import datetime

    from tessera.sources import versioned

    root = f"{scratch_dir}/current_ratings"
    events = ratings.rating_events(spark, odd).select("user_id", "movie_id", "rating", "rated_at")
    first = ratings.merge_latest_ratings(spark, events, root)
    n_first = first.count()
    # A made-up later re-rating of one existing pair, and one new pair.
    pair = first.orderBy("user_id", "movie_id").first()
    extra = spark.createDataFrame(
        [(pair.user_id, pair.movie_id, 0.5, datetime(2030, 1, 1)), (10 ** 9, 1, 4.0, datetime(2030, 1, 1))],
        "user_id long, movie_id long, rating double, rated_at timestamp_ntz",
    )
    merged = ratings.merge_latest_ratings(spark, extra, root)
    rows = {(r.user_id, r.movie_id): r for r in merged.collect()}
    assert len(rows) == n_first + 1
    assert rows[(pair.user_id, pair.movie_id)].rating == 0.5
    assert rows[(pair.user_id, pair.movie_id)].events == pair.events + 1
    versions = versioned.committed_versions(spark, f"{root}/current")
    newest = versions[-1][1]
    import os
    assert len([d for d in os.listdir(newest.replace("file:", "")) if d.startswith("bucket=")]) <= 2
    again = ratings.merge_latest_ratings(spark, extra, root)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
