"""Pivots, dummy coding and tag encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_set(df: DataFrame, column: str) -> Column:
    """The sorted distinct non-null values of ``column``, as an array that stays inside the plan."""
    return df.agg(F.array_sort(F.collect_set(column))).scalar()


def pivot_long(
    df: DataFrame,
    row_keys: list[str],
    pivot_col: str,
    measures: dict[str, Column],
    levels: Column | None = None,
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """Cross-tabulate and return it long: one row per (row key, pivot level).

    Every level appears for every row key, so absent combinations are explicit
    (null, or ``fill`` per measure).  ``levels`` is an array column, by default
    :func:`level_set` of ``pivot_col``.  Rows are aggregated per key and level
    first; each key then looks up all levels among its own few results.
    """
    cells = df.groupBy(*row_keys, pivot_col).agg(*[expr.alias(name) for name, expr in measures.items()])
    found = F.collect_list(F.when(F.col(pivot_col).isNotNull(), F.struct(pivot_col, F.struct(*measures))))
    per_key = cells.groupBy(*row_keys).agg(F.map_from_entries(found).alias("__found"))
    every = per_key.withColumn("__levels", level_set(df, pivot_col) if levels is None else levels)
    long = every.select(*row_keys, "__found", F.explode("__levels").alias(pivot_col))
    fill = fill or {}
    values = [F.try_element_at("__found", F.col(pivot_col))[name] for name in measures]
    return long.select(
        *row_keys,
        pivot_col,
        *[(F.coalesce(v, F.lit(fill[n])) if n in fill else v).alias(n) for n, v in zip(measures, values, strict=True)],
    )


def one_hot_drop_first(df: DataFrame, columns: list[str], levels: dict[str, list] | None = None) -> DataFrame:
    """Replace each column by 0/1 columns ``<column>_<level>``, dropping its first sorted level.

    Column names do not depend on case, so of levels that differ only in case the
    later ones get a number: ``genre_Drama``, ``genre_drama_2``.  The levels become
    columns and so are read to the Spark driver unless they are given.
    """
    coded, taken = [], {c.lower() for c in df.columns if c not in columns}
    for c in columns:
        known = (levels or {}).get(c) or [r[0] for r in df.select(c).distinct().collect() if r[0] is not None]
        for level in sorted(known)[1:]:
            name, n = f"{c}_{level}", 1
            while name.lower() in taken:
                n += 1
                name = f"{c}_{level}_{n}"
            taken.add(name.lower())
            coded.append(F.col(c).eqNullSafe(F.lit(level)).cast("int").alias(name))
    return df.select(*[c for c in df.columns if c not in columns], *coded)


def sorted_vocabulary_column(df: DataFrame, tags_col: str) -> Column:
    """The sorted distinct tags of all rows, as an array-valued scalar subquery.

    It stays inside the plan (no driver round trip), so encoding by it is lazy.
    """
    vocab = df.select(F.explode(tags_col).alias("t")).agg(F.array_sort(F.collect_set("t")))
    return vocab.scalar()


def multi_hot(tags: Column, vocab: Column) -> Column:
    """0/1 array over ``vocab``: 1 where the row's tag array contains the vocabulary entry."""
    return F.transform(vocab, lambda t: F.array_contains(tags, t).cast("int"))
