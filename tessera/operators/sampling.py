"""Seeded sampling and splitting that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import fraction_cut, seeded_md5, seeded_u32


def seeded_sample(df: DataFrame, seed: int, key: str, n: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the smallest seeded draws.

    Planned as a top-n (each task keeps its best ``n``), never a full sort.
    """
    h = seeded_u32(seed, key)
    return df.orderBy(h, F.col(key)).limit(n)


def seeded_split(
    df: DataFrame,
    seed: int,
    keys: list[str],
    test_fraction: float,
    name: str = "split",
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Label each row train or test by a seeded hash of ``keys``.

    All rows sharing the key values land on the same side, and the label is a
    pure function of the key text, so reruns and repartitioning give the same split.
    """
    cut = fraction_cut(test_fraction)
    return df.withColumn(
        name, F.when(seeded_u32(seed, *keys) < F.lit(cut), F.lit(labels[1])).otherwise(F.lit(labels[0]))
    )


def _with_hash_rank(df: DataFrame, seed: int, keys: list[str]) -> tuple[DataFrame, Column]:
    """Number the rows by a seeded hash of ``keys`` as ``__rank``, from 0, and give their total.

    Rows are counted per hash range first.  A row's rank is the number of rows in
    earlier ranges and its place in its own range, so no task sorts more than one of
    65,536 ranges.
    """
    digest = seeded_md5(seed, *keys)
    first = F.substring(digest, 1, 4)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(first.alias("__range")).agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    # Rows are dealt out before they get their hashes, which are longer than most rows and hardly compress.
    hashed = df.repartition(first).withColumns({"__hash": digest, "__range": first})
    place = F.row_number().over(Window.partitionBy("__range").orderBy("__hash"))
    ranked = hashed.join(F.broadcast(starts), "__range").withColumn("__rank", F.col("__start") + place - 1)
    return ranked.drop("__hash", "__range", "__start"), sizes.select(F.sum("__size")).scalar()


def exact_folds(df: DataFrame, seed: int, keys: list[str], folds: int, name: str = "fold") -> DataFrame:
    """Deal the rows into ``folds`` whose sizes differ by one at most, numbered from 0.

    Rows with different ``keys`` get the same fold on any partitioning; of rows that
    share them and lie on a border, any may be on either side.
    """
    ranked, total = _with_hash_rank(df, seed, keys)
    return ranked.withColumn(name, F.floor(F.col("__rank") * folds / total).cast("int")).drop("__rank")


def exact_split(
    df: DataFrame, seed: int, keys: list[str], test_fraction: float, name: str = "split", labels: tuple[str, str] = ("train", "test")
) -> DataFrame:
    """Label exactly ``ceil(rows * test_fraction)`` rows test and the others train, as :func:`exact_folds` deals them."""
    ranked, total = _with_hash_rank(df, seed, keys)
    is_test = F.col("__rank") < F.ceil(total * F.lit(test_fraction))
    return ranked.withColumn(name, F.when(is_test, labels[1]).otherwise(labels[0])).drop("__rank")
