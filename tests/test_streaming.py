"""Streaming jobs: restart after new files arrive, repeats across files, equality with batch."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera.plans import web
from tessera.streaming import jobs


@pytest.fixture(scope="module")
def source(data_root):
    for folder in (f"{data_root}/odd", f"{os.path.dirname(data_root)}/odd", f"{data_root}/sf0.01"):
        if os.path.isdir(folder):
            return folder
    pytest.skip("no test tables")


def _write_parts(frame: pd.DataFrame, folder: str, start: int, parts: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(_split(frame, parts)):
        chunk.to_parquet(f"{folder}/part-{start + i:05d}.parquet", index=False)


def _split(frame, parts):
    size = -(-len(frame) // parts)
    return [frame.iloc[i:i + size] for i in range(0, len(frame), size)]


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_users_and_page_reach_survive_restart(spark, source, scratch_dir):
    raw = pd.read_parquet(f"{source}/web_event_params.parquet")
    half = len(raw) // 2
    table = f"{scratch_dir}/web_event_params.parquet"
    _write_parts(raw.iloc[:half], table, 0, 3)
    first = _as_set(jobs.streaming_daily_active_users(spark, scratch_dir))
    assert first == _as_set(web.daily_active_users(spark, scratch_dir))
    # New files arrive: the rest of the export plus exact repeats of rows already streamed.
    _write_parts(pd.concat([raw.iloc[half:], raw.iloc[: half // 4]]), table, 3, 3)
    after = _as_set(jobs.streaming_daily_active_users(spark, scratch_dir))
    assert after == _as_set(web.daily_active_users(spark, scratch_dir))
    reach = _as_set(jobs.streaming_page_reach(spark, scratch_dir))
    assert reach == _as_set(web.page_reach(spark, scratch_dir))
    # Running again with nothing new changes nothing.
    assert _as_set(jobs.streaming_daily_active_users(spark, scratch_dir)) == after


def test_user_rating_means_skip_invalid_and_repeats(spark, source, scratch_dir):
    raw = pd.read_parquet(f"{source}/ratings.parquet")
    table = f"{scratch_dir}/ratings.parquet"
    _write_parts(raw, table, 0, 2)
    jobs.streaming_user_rating_means(spark, scratch_dir)
    _write_parts(raw.iloc[:500], table, 2, 1)
    got = {r.user_id: r for r in jobs.streaming_user_rating_means(spark, scratch_dir).collect()}
    ok = raw.drop_duplicates()
    ok = ok[ok.rating.notna() & ok.rating.between(0.5, 5.0) & ((ok.rating * 2) % 1 == 0)]
    want = ok.groupby("user_id").agg(n=("rating", "size"), m=("rating", "mean"), last=("rated_epoch", "max"))
    assert set(got) == set(want.index)
    for uid, row in want.iterrows():
        r = got[uid]
        assert r.ratings == row.n and abs(r.mean_rating - row.m) < 1e-9 and r.last_rated_epoch == row["last"]


def test_distinct_totals_keep_each_member_once(spark):
    """Made-up visits with repeats and nulls; a row that is told apart names its visitor once."""
    rows = [("d", "a", "1", "x"), ("d", "a", "1", "x"), ("d", "a", "1", None), ("d", None, "1", "x"), ("d", None, None, None), ("e", "a", "1", "x")]
    visits = spark.createDataFrame(rows, "day string, visitor string, time string, name string")
    totals = jobs.distinct_totals(visits, "day", "visitor", ["visitor", "time", "name"], "visitors", "visits")
    assert _as_set(totals) == [("d", 2, 4), ("e", 1, 1)]
    told_apart = [line for line in totals._jdf.queryExecution().analyzed().toString().split("\n") if "Deduplicate" in line]
    assert len(told_apart) == 1 and "visitor#" not in told_apart[0] and "__member#" in told_apart[0]


def test_many_runs_with_repeats_and_very_late_rows(spark, source, scratch_dir):
    raw = pd.read_parquet(f"{source}/web_event_params.parquet")
    table = f"{scratch_dir}/web_event_params.parquet"
    # The newest rows come first, so all others are late, and the last file repeats earlier rows.
    chunks = _split(raw.iloc[::-1], 4)
    for i, chunk in enumerate(chunks):
        _write_parts(pd.concat([chunk, chunks[0].iloc[:200]]) if i == 3 else chunk, table, i, 1)
        got = _as_set(jobs.streaming_daily_active_users(spark, scratch_dir))
        assert got == _as_set(web.daily_active_users(spark, scratch_dir))
