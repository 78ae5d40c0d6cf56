"""Exact splits, recommendations and the factor model on small made-up ratings and on the tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.factors import factor_predictions, number_values
from tessera.operators import recommend as operators
from tessera.operators.recommend import best_titles
from tessera.operators.sampling import exact_folds, exact_split
from tessera.plans import recommend


@pytest.mark.parametrize(("rows", "share"), [(0, 0.1), (1, 0.1), (1001, 0.1), (1000, 0.25)])
def test_exact_split_sizes_on_any_partitioning(spark, rows, share):
    df = spark.range(rows)
    splits = [exact_split(df.repartition(n), 5, ["id"], share).where("split = 'test'") for n in (1, 7)]
    first, second = ({r.id for r in s.collect()} for s in splits)
    assert first == second and len(first) == math.ceil(rows * share)


def test_exact_folds_of_repeated_rows_differ_by_one(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(100)], "k long")
    sizes = sorted(r["count"] for r in exact_folds(df, 5, ["k"], 7).groupBy("fold").count().collect())
    assert len(sizes) == 7 and sum(sizes) == 100 and sizes[-1] - sizes[0] == 1


def test_fold_errors_follow_from_sums(spark, sf0001):
    """No rating meets a mean row by row, and the errors are those of doing so."""
    found = recommend.predictor_cross_validation(spark, sf0001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    folder = os.path.dirname(found.inputFiles()[0])
    rows = spark.read.parquet(folder).toPandas()
    errors = {(r.fold, r.predictor): (r.test_rows, r.rmse) for r in found.collect()}
    assert len(errors) == 3 * rows.fold.nunique()
    for fold, test in rows.groupby("fold"):
        train = rows[rows.fold != fold]
        overall = train.rating.mean()
        for name, predicted in (
            ("global_mean", overall),
            ("user_mean", test.user_id.map(train.groupby("user_id").rating.mean()).fillna(overall)),
            ("item_mean", test.movie_id.map(train.groupby("movie_id").rating.mean()).fillna(overall)),
        ):
            assert errors[fold, name] == (len(test), pytest.approx(((test.rating - predicted) ** 2).mean() ** 0.5, rel=1e-12))


def test_errors_are_exact_for_equal_ratings_and_null_without_training(spark):
    rows = spark.createDataFrame([(0, 1, 3.5), (0, 2, 3.5), (1, 1, 3.5), (1, 1, 3.5)], "fold int, user_id long, rating double")
    error = operators.squared_error_of(F.col("mean"))
    found = operators.left_out_means(rows, "fold", "user_id").select("fold", "user_id", "ratings", error.alias("error")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0.0), (0, 2, 1, None), (1, 1, 2, 0.0)]


def test_rows_are_dealt_out_without_their_hashes(spark):
    """Ranking by hash has one exchange of the rows, which carries their own columns only."""
    plan = exact_folds(spark.range(50), 5, ["id"], 7)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning(substring(md5(" in line]
    window = plan[:plan.index("Exchange hashpartitioning(substring(md5(")]
    assert dealt and "Exchange hashpartitioning(__range" not in window


def test_best_titles_equals_scoring_every_pair(spark):
    rng = random.Random(8)
    tags = "abcde"
    titles = [(i, rng.sample(tags, rng.randint(1, 3)), rng.randint(0, 4)) for i in range(80)]
    profile = [(u, t, rng.choice([1.0, 2.5, 4.0])) for u in range(12) for t in tags if rng.random() < 0.7]
    rated = [(u, i) for u in range(12) for i, _, _ in titles if rng.random() < (0.95 if u == 3 else 0.3)]
    found = best_titles(
        spark.createDataFrame(profile, "user_id long, tag string, score double"),
        spark.createDataFrame(titles, "movie_id long, tags array<string>, popular long"),
        spark.createDataFrame(rated, "user_id long, movie_id long"),
        5,
    ).collect()
    expected = []
    for user in range(12):
        scores = {t: s for u, t, s in profile if u == user}
        pairs = []
        for i, ts, popular in titles:
            used = [scores[t] for t in ts if t in scores]
            if used and (user, i) not in rated:
                pairs.append((-round(sum(used) / len(used), 9), -popular, i))
        expected += [(user, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(pairs)[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_rated_titles_are_read_once(spark):
    """Each shelf brings the places that its user has rated, so nothing is looked up among the ratings again."""
    found = best_titles(
        spark.createDataFrame([(u, "a", 3.0) for u in range(7)], "user_id long, tag string, score double"),
        spark.createDataFrame([(i, ["a"], 0) for i in range(80)], "movie_id long, tags array<string>, popular long"),
        spark.range(0, 77).selectExpr("id % 7 AS user_id", "id AS movie_id"),
        2,
    )
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 77") == 1
    assert {(r.user_id, r.rank): r.movie_id for r in found.where("user_id < 2").collect()} == {(0, 1): 1, (0, 2): 2, (1, 1): 0, (1, 2): 2}


def test_titles_listed_twice_and_users_without_id(spark):
    """Made-up rows: a repeated title is offered twice or, once rated, not at all; a null user has rated nothing."""
    titles = [(1, ["a"], 5), (1, ["a"], 5), (2, ["a"], 3), (2, ["a"], 3), (3, ["a", "b"], 9), (4, ["b"], 0)]
    found = best_titles(
        spark.createDataFrame([(7, "a", 4.0), (None, "a", 2.0)], "user_id long, tag string, score double"),
        spark.createDataFrame(titles, "movie_id long, tags array<string>, popular long"),
        spark.createDataFrame([(7, 1), (None, 3)], "user_id long, movie_id long"),
        3,
    ).collect()
    assert sorted((r.user_id or 0, r["rank"], r.movie_id, r.score) for r in found) == [
        (0, 1, 3, 2.0), (0, 2, 1, 2.0), (0, 3, 1, 2.0), (7, 1, 3, 4.0), (7, 2, 2, 4.0), (7, 3, 2, 4.0)
    ]


def test_users_keep_few_of_many_shelves(spark, monkeypatch):
    """Made-up users and shelves, compared in several groups: no row for every pair of them."""
    monkeypatch.setattr(operators, "USERS_AT_ONCE", 7)
    monkeypatch.setattr(operators, "SHELVES_AT_ONCE", 100)
    profile = [(u, f"t{t}", float((u * t) % 9 + 1)) for u in range(20) for t in range(20)]
    shelves = [(f"t{a}|t{b}", 1, [f"t{a}", f"t{b}"], (-a, b)) for a in range(20) for b in range(a)]
    found = operators._scored_shelves(
        spark.createDataFrame(profile, "user_id long, tag string, score double"),
        spark.createDataFrame(shelves, "shelf string, size long, tags array<string>, lead struct<unpopular: long, first: long>"),
        spark.createDataFrame([(3, "t1|t0", 1)], "user_id long, shelf string, known long"),
        4,
        "user_id",
    ).toPandas()
    scores = {(u, t): s for u, t, s in profile}
    assert 20 * 4 <= len(found) <= 20 * 4 * 4
    for user, rows in found.groupby("user_id"):
        best = sorted(((scores[user, a] + scores[user, b]) / 2 for _, _, (a, b), _ in shelves), reverse=True)
        assert sorted(rows.score, reverse=True)[:4] == best[:4]


def test_numbers_are_dense_and_ids_stay_apart(spark):
    ids = [2**62, 2**62 + 1, -5, 0, 2**32, 0, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(4)
    numbers = {r.id: r.n for r in number_values(df, "id", "n").collect()}
    assert set(numbers) == set(ids) - {None} and sorted(numbers.values()) == list(range(5))


def test_factors_recover_tastes_and_fall_back_to_the_mean(spark):
    """Two groups of made-up users like opposite halves of the titles."""
    rng = np.random.default_rng(2)
    rows = [(2**40 + u, 2**40 * (i + 1), 4.5 if (u + i) % 2 else 1.5) for u in range(40) for i in range(30) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    test = df.sample(0.2, 1).union(spark.createDataFrame([(1, 2**40, 3.0)], df.schema)).cache()
    train = df.join(test, ["user_id", "movie_id"], "left_anti")
    found = factor_predictions(train, test).toPandas()
    mean = train.agg(F.avg("rating")).first()[0]
    assert len(found) == test.count()
    assert (found[~found.known].prediction - mean).abs().max() < 1e-12 and (~found.known).sum() == 1
    assert ((found.prediction - found.rating)[found.known] ** 2).mean() < 0.5
    assert factor_predictions(train.limit(0), test).where("known").count() == 0


def test_factor_model_is_about_as_good_as_the_mean_or_better(spark, sf001):
    found = recommend.factor_model_predictions(spark, sf001).toPandas()
    train = recommend.rating_split(spark, sf001).where("split = 'train'").agg(F.avg("rating")).first()[0]
    error, of_mean = (((found.rating - p) ** 2).mean() ** 0.5 for p in (found.prediction, train))
    assert found.prediction.notna().all() and error <= 1.05 * of_mean
