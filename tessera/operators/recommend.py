"""Rating predictors in long form: means, tag profiles and content-based scores.

Everything is expressed as joins and grouped aggregates on (user, item, tag)
tables, so the work is spread by key and there is no per-row Python loop and
no wide user x tag matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_mean(train: DataFrame, rating: str = "rating") -> Column:
    """Mean training rating as a scalar subquery."""
    return train.select(F.avg(rating)).scalar()


def baseline_predictions(
    train: DataFrame,
    test: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """Global, per-user and per-item mean predictions for every test row.

    Users or items without training rows fall back to the global mean; the
    ``*_seen`` flags say which rows did.  The means are aggregated before the
    joins, so each join matches one row per key.
    """
    g = global_mean(train, rating)
    user_means = train.groupBy(user).agg(F.avg(rating).alias("__um"))
    item_means = train.groupBy(item).agg(F.avg(rating).alias("__im"))
    joined = test.join(user_means, user, "left").join(item_means, item, "left")
    return joined.select(
        user, item, rating,
        g.alias("pred_global"),
        F.coalesce(F.col("__um"), g).alias("pred_user"),
        F.coalesce(F.col("__im"), g).alias("pred_item"),
        F.col("__um").isNotNull().alias("user_seen"),
        F.col("__im").isNotNull().alias("item_seen"),
    )


def tag_profile(
    train: DataFrame,
    item_tags: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    tag: str = "genre",
    rating: str = "rating",
) -> DataFrame:
    """Each user's mean rating per tag over the items carrying it (score, ratings)."""
    return train.join(item_tags, item).groupBy(user, tag).agg(
        F.avg(rating).alias("score"), F.count(F.lit(1)).alias("ratings")
    )


def _pair_scores(test, item_tags, profile, user, item, tag):
    pairs = test.select(user, item).distinct()
    return pairs.join(item_tags, item).join(profile.select(user, tag, "score"), [user, tag], "left")


def content_predictions(
    test: DataFrame,
    item_tags: DataFrame,
    profile: DataFrame,
    fallback: Column,
    user: str = "user_id",
    item: str = "movie_id",
    tag: str = "genre",
    rating: str = "rating",
) -> DataFrame:
    """Unweighted mean of the user's profile scores over the item's tags.

    Tags the user never rated are skipped; with none left the prediction is
    ``fallback``.  Scores are computed once per distinct (user, item) pair and
    joined back to the test rows.
    """
    per_pair = _pair_scores(test, item_tags, profile, user, item, tag).groupBy(user, item).agg(
        F.avg("score").alias("__p"), F.count("score").alias("__used")
    )
    return test.join(per_pair, [user, item], "left").select(
        user, item, rating,
        F.coalesce(F.col("__p"), fallback).alias("prediction"),
        F.coalesce(F.col("__used"), F.lit(0)).cast("int").alias("tags_used"),
    )


def explain_predictions(
    test: DataFrame,
    item_tags: DataFrame,
    profile: DataFrame,
    fallback: Column,
    user: str = "user_id",
    item: str = "movie_id",
    tag: str = "genre",
) -> DataFrame:
    """The per-tag scores behind each (user, item) prediction, with the prediction."""
    scored = _pair_scores(test, item_tags, profile, user, item, tag)
    # A window over one (user, item) pair spans only that item's tags.
    w = Window.partitionBy(user, item)
    return scored.select(
        user, item, tag, "score",
        F.coalesce(F.avg("score").over(w), fallback).alias("prediction"),
    )


#: Users and shelves that one task compares at a time.
USERS_AT_ONCE, SHELVES_AT_ONCE = 2048, 65536


def _scored_shelves(profile: DataFrame, shelves: DataFrame, known: DataFrame, k: int, user: str) -> DataFrame:
    """Every user's best shelves with their scores: down to the ``k``-th of which the user has rated nothing.

    Each of those ``k`` has a title to offer that goes before all titles of the shelves left
    out.  Groups of users meet groups of shelves, and only the best ones leave a task, so no
    row is made per user and shelf.  ``known`` has the places of the titles that a user rated;
    each shelf comes with the list of its own.
    """
    users = profile.groupBy(user).agg(F.collect_list(F.struct("tag", "score")).alias("tastes"))
    seen = known.groupBy(user).agg(F.collect_list(F.struct(F.xxhash64("shelf").alias("id"), "known")).alias("seen"))
    n_users, n_shelves = (
        df.agg(F.approx_count_distinct(key)).first()[0] for df, key in ((profile, user), (shelves, "shelf"))
    )
    parts, blocks = math.ceil(n_users / USERS_AT_ONCE) or 1, math.ceil(n_shelves / SHELVES_AT_ONCE) or 1
    kind = profile.schema[user].dataType
    people = users.join(seen, user, "left").select(
        F.pmod(F.xxhash64(user), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.col(user).cast("string").alias("who"), "tastes.tag", "tastes.score",
        F.coalesce("seen.id", F.array().cast("array<long>")).alias("seen"),
        F.coalesce(F.col("seen.known").cast("array<int>"), F.array().cast("array<int>")).alias("known"),
    )
    offers = shelves.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.pmod(F.xxhash64("shelf"), F.lit(blocks)).alias("block"),
        "shelf", F.xxhash64("shelf").alias("id"), "tags", "size", "lead.unpopular", "lead.first",
    )

    def compare(people: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        return _best_of_block(people, offers, k)

    groups = people.groupBy("part", "block").cogroup(offers.groupBy("part", "block"))
    best = groups.applyInPandas(compare, "who string, shelf string, size long, score double, known array<int>")
    return best.select(F.col("who").cast(kind).alias(user), "shelf", "size", "score", "known")


def _positions(index: pd.Index, lists: pd.Series) -> list[np.ndarray]:
    """Where the values of each list stand in ``index``, -1 for those that it lacks."""
    at = index.get_indexer(np.concatenate(lists.to_numpy()))
    return np.split(at, np.cumsum(lists.map(len).to_numpy())[:-1])


def _best_of_block(people: pd.DataFrame, offers: pd.DataFrame, k: int) -> pd.DataFrame:
    n, lowest = len(offers), np.iinfo(np.int64).min
    if not n or people.empty:
        return pd.DataFrame({"who": [], "shelf": [], "size": [], "score": [], "known": []})
    offers = offers.sort_values(["unpopular", "first"], ignore_index=True)
    codes, tags = pd.factorize(np.concatenate(offers["tags"].to_numpy()))
    shelf = np.repeat(np.arange(n), offers["tags"].map(len))
    liked, seen = _positions(pd.Index(tags), people["tag"]), _positions(pd.Index(offers["id"]), people["seen"])
    chosen, scores, known = [], [], []
    for at, likes, rated, places in zip(liked, people["score"], seen, people["known"]):
        liking, has = np.zeros(len(tags)), np.zeros(len(tags))
        liking[at[at >= 0]], has[at[at >= 0]] = likes[at >= 0], 1
        count = np.bincount(shelf, has[codes], n)
        mean = np.bincount(shelf, liking[codes], n) / np.maximum(count, 1)
        billionths = (np.sign(mean) * np.floor(np.abs(mean) * 1e9 + 0.5)).astype(np.int64)
        # Higher is better; of equal scores, the shelf with the more popular first title.
        order = np.where(count > 0, billionths * n - np.arange(n), lowest)
        unseen = order.copy()
        unseen[rated[rated >= 0]] = lowest
        last = np.partition(unseen, n - k)[n - k] if n > k else lowest
        best = np.flatnonzero((order >= last) & (count > 0))
        chosen.append(best)
        scores.append(billionths[best] / 1e9)
        by_shelf = np.argsort(rated)
        begin, end = (np.searchsorted(rated, best, side, by_shelf) for side in ("left", "right"))
        known += [places[by_shelf[i:j]] for i, j in zip(begin, end)]
    best = offers.iloc[np.concatenate(chosen)]
    return pd.DataFrame({
        "who": np.repeat(people["who"].to_numpy(), [len(c) for c in chosen]), "shelf": best["shelf"].to_numpy(),
        "size": best["size"].to_numpy(), "score": np.concatenate(scores), "known": known,
    })


def best_titles(
    profile: DataFrame, titles: DataFrame, rated: DataFrame, k: int, user: str = "user_id", item: str = "movie_id"
) -> DataFrame:
    """The ``k`` best unrated titles of every user, without scoring all pairs of users and titles.

    ``profile``: ``user``, ``tag`` and ``score``.  ``titles``: ``item``, its array ``tags`` and how
    ``popular`` it is.  ``rated``: distinct ``user`` and ``item``.  A title scores the mean of the
    profile over those of its tags that have one, rounded to nine decimals; equal scores go to
    the more popular title, then to the smaller id.

    Titles with equal tags score alike, so they share a shelf.  Users are scored
    against shelves, take titles from the best shelves only, and from each no more than
    ``k`` beyond those that they have rated.  ``profile`` and ``titles`` are read several times.
    """
    placed = titles.select(item, "popular", F.array_join(F.array_sort("tags"), "|").alias("shelf"), "tags")
    by_popularity = Window.partitionBy("shelf").orderBy(F.desc("popular"), item)
    placed = placed.withColumn("place", F.row_number().over(by_popularity))
    lead = F.min(F.struct((-F.col("popular")).alias("unpopular"), F.col(item).alias("first")))
    shelves = placed.groupBy("shelf").agg(F.count(F.lit(1)).alias("size"), F.first("tags").alias("tags"), lead.alias("lead"))

    known = rated.join(placed.select(item, "shelf", F.col("place").alias("known")), item).select(user, "shelf", "known")
    open_shelves = _scored_shelves(profile, shelves, known, k, user)
    # How many titles a user can still take from strictly better shelves.
    better = Window.partitionBy(user).orderBy("key").rangeBetween(Window.unboundedPreceding, -1)
    open_shelves = open_shelves.withColumn("key", -F.round(F.col("score") * 1_000_000_000).cast("long"))
    open_shelves = open_shelves.withColumn("before", F.coalesce(F.sum(F.col("size") - F.size("known")).over(better), F.lit(0)))

    reach = F.least(F.col("size"), F.size("known") + k).cast("int")
    unrated = F.array_except(F.sequence(F.lit(1), reach), "known")
    taken = open_shelves.where(F.col("before") < k).select(user, "shelf", "score", F.explode(unrated).alias("place"))
    candidates = taken.join(placed.drop("tags"), ["shelf", "place"])
    rank = F.row_number().over(Window.partitionBy(user).orderBy(F.desc("score"), F.desc("popular"), item))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select(user, "rank", item, "score")


def left_out_means(rows: DataFrame, fold: str, by: str | None = None, rating: str = "rating") -> DataFrame:
    """Mean rating outside each fold, in all or per value of ``by``, for every fold with rows.

    Taken from sums per fold, so all folds are trained in one pass.  Null where the
    other folds hold no rating.  With it come the number, sum and sum of squares of the
    fold's own ratings (``ratings``, ``total``, ``squares``).
    """
    keys = [by] if by else []
    value = F.col(rating)
    sums = rows.groupBy(*keys, fold).agg(
        F.count(value).alias("ratings"), F.sum(value).alias("total"), F.sum(value * value).alias("squares")
    )
    # One row per fold in each window.
    whole = Window.partitionBy(*keys) if by else Window.partitionBy(F.lit(0))
    others = F.sum("ratings").over(whole) - F.col("ratings")
    mean = F.when(others > 0, F.try_divide(F.sum("total").over(whole) - F.col("total"), others)).alias("mean")
    return sums.select(*keys, fold, mean, "ratings", "total", "squares")


def squared_error_of(prediction: Column) -> Column:
    """Summed squared error of one prediction for all ratings behind ``ratings``, ``total`` and ``squares``."""
    # Their spread around their own mean, and how far that mean is off.
    own = F.col("total") / F.col("ratings")
    return F.col("squares") - F.col("total") * own + F.col("ratings") * F.pow(own - prediction, 2)


def squared_error_summary(df: DataFrame, actual: str, predictions: dict[str, Column],
                          fallbacks: dict[str, Column] | None = None) -> DataFrame:
    """MSE, RMSE, row count and fallback count per named predictor, in one pass."""
    fallbacks = fallbacks or {}
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, pred) in enumerate(predictions.items()):
        exprs.append(F.avg(F.pow(F.col(actual) - pred, 2)).alias(f"__mse{i}"))
        fb = fallbacks.get(name)
        exprs.append((F.count_if(fb) if fb is not None else F.lit(0)).alias(f"__fb{i}"))
    wide = df.agg(*exprs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("predictor"),
                F.col(f"__mse{i}").alias("mse"),
                F.sqrt(F.col(f"__mse{i}")).alias("rmse"),
                F.col("__rows").cast("long").alias("test_rows"),
                F.col(f"__fb{i}").cast("long").alias("fallback_rows"),
            )
            for i, name in enumerate(predictions)
        ]
    )
    return wide.select(F.inline(entries))
