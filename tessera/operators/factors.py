"""Latent taste factors of users and titles, learned by alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.recommend import global_mean
from tessera.session import cut_lineage


def number_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number the distinct values of ``column`` from 0, without gathering them in one task."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(column)
    placed = cut_lineage(values.withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    # One row per partition.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    index = F.col("__at") - F.col("__first") + F.col("__start")
    return placed.join(starts, part == F.col("__part")).select(column, index.cast("int").alias(name))


def factor_predictions(
    train: DataFrame,
    test: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    rank: int = 8,
    iterations: int = 10,
    penalty: float = 0.15,
    seed: int = 33,
) -> DataFrame:
    """Predict every row of ``test`` from factors learned from ``train``.

    The factors explain how a rating differs from the training mean.  ``known`` tells
    whether both the user and the title have training ratings; the others get the mean.
    The learner takes 32-bit ids, so users and titles are numbered first: any ids stay apart.
    """
    mean = global_mean(train, rating)
    users, items = number_values(train, user, "__user"), number_values(train, item, "__item")
    numbered = train.join(users, user).join(items, item)
    deviations = cut_lineage(numbered.select("__user", "__item", (F.col(rating) - mean).cast("float").alias("__deviation")))
    predicted = test.join(users, user, "left").join(items, item, "left")
    known = F.col("__user").isNotNull() & F.col("__item").isNotNull()
    if deviations.isEmpty():
        return predicted.select(user, item, rating, known.alias("known"), mean.alias("prediction"))
    als = ALS(
        userCol="__user", itemCol="__item", ratingCol="__deviation",
        rank=rank, maxIter=iterations, regParam=penalty, seed=seed,
    )
    model = als.fit(deviations)
    users_of, items_of = (
        factors.select(F.col("id").alias(name), F.col("features").alias(f"{name}_factors"))
        for factors, name in ((model.userFactors, "__user"), (model.itemFactors, "__item"))
    )
    value = F.aggregate(
        F.zip_with("__user_factors", "__item_factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x
    )
    return predicted.join(users_of, "__user", "left").join(items_of, "__item", "left").select(
        user, item, rating, known.alias("known"), (mean + F.coalesce(value, F.lit(0.0))).alias("prediction")
    )
