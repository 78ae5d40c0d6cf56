"""Random forests on array features, grown level by level over all trees at once.

Every pass over the training rows finds the best splits of all nodes on one
level.  A large node is counted where its rows lie, and only the counts move; of
a small node, the rows move with the few features that it may split on.  So a
pass moves no more than that for each row and tree, however many nodes there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Training rows that a task holds as single bytes, and rows of all nodes that are split together.
TASK_ROWS = 32_768
SLICE_ROWS = 100_000
#: Nodes whose counts are laid out at a time.
NODES_AT_ONCE = 64
#: In place of a node's feature.
LEAF, WAITING = -1, -2


@dataclass
class Trees:
    """Nodes of all trees; tree ``t`` begins at node ``t``.

    Rows whose bin of ``feature`` is at most ``cut`` go to node ``child``, the others
    to the one after it.  For a leaf, ``child`` is its row in the table of class
    shares; for a node waiting to be split, its place in line.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    def ends(self, binned: np.ndarray, tree: int) -> np.ndarray:
        """The node of ``tree`` in which each row ends."""
        flat, width = binned.ravel(), binned.shape[1]
        at = np.full(len(binned), tree, np.int32)
        rows, node = np.arange(len(binned)), at
        while len(rows):
            feature = self.feature[node]
            if (feature < 0).any():
                inner = np.flatnonzero(feature >= 0)
                rows, node, feature = rows[inner], node[inner], feature[inner]
            node = self.child[node] + (flat[rows * width + feature] > self.cut[node])
            at[rows] = node
        return at


@dataclass
class ForestModel:
    """A fitted forest: the trees, the class shares of their leaves, and the bounds of the features' bins."""

    features: str
    bounds: list[np.ndarray]
    trees: int
    nodes: Trees
    shares: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction``, the class with the largest share over all trees."""
        model = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predict(values: pd.Series) -> pd.Series:
            forest = model.value
            binned = _bins(values, forest.bounds)
            votes = np.zeros((len(binned), forest.shares.shape[1]))
            for tree in range(forest.trees):
                votes += forest.shares[forest.nodes.child[forest.nodes.ends(binned, tree)]]
            return pd.Series(votes.argmax(axis=1).astype("float64"))

        return df.withColumn("prediction", predict(self.features))


def fit_forest(
    train: DataFrame,
    label: str,
    features: str = "features",
    trees: int = 100,
    seed: int = 42,
    max_depth: int = 20,
    max_bins: int = 32,
    bootstrap: bool = True,
) -> ForestModel:
    """Random forest on a numeric array column, with sqrt-feature subsets per split and Gini impurity.

    Labels are whole numbers from 0.  With ``bootstrap=False`` every tree sees all
    training rows and the trees differ only by their random feature subsets, which
    helps on small training sets; the forest then does not depend on how the rows
    are partitioned.  The model's nodes are held by the driver and every task.
    """
    spark = train.sparkSession
    count, top = train.agg(F.count(F.lit(1)), F.max(label)).first()
    if not count:
        raise ValueError("a forest needs training rows")
    classes = int(top) + 1
    parts = max(spark.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    dealt = train.select(F.col(label).cast("int").alias("label"), F.col(features).alias("features"))
    dealt = dealt.repartition(parts).persist()
    bounds = _bin_bounds(dealt, max_bins)
    rows = _binned_rows(dealt, bounds, trees if bootstrap else 0, seed).persist()
    rng = np.random.default_rng(seed)
    subset = int(np.ceil(np.sqrt(len(bounds))))

    nodes = Trees(np.full(trees, WAITING, np.int16), np.zeros(trees, np.uint8), np.arange(trees, dtype=np.int32))
    shares = [np.eye(classes)]
    waiting, sizes = np.arange(trees), np.full(trees, count)
    for depth in range(max_depth):
        drawn = _draw_subsets(rng, len(waiting), len(bounds), subset)
        feature, cut, counts = _best_splits(rows, nodes, trees, drawn, sizes, max_bins, classes)
        # A node that no drawn feature splits is a leaf, and so are pure children and those on the last level.
        split = feature != LEAF
        first = len(nodes.feature) + 2 * (np.cumsum(split) - 1)
        nodes.feature[waiting], nodes.cut[waiting] = feature, cut
        nodes.child[waiting[split]] = first[split]
        children = counts[split].reshape(-1, classes)
        ends = ((children > 0).sum(axis=1) == 1) | (depth == max_depth - 1)
        place = np.empty(len(children), np.int32)
        place[ends] = _leaf_shares(children[ends], shares)
        place[~ends] = np.arange((~ends).sum())
        nodes.child[waiting[~split]] = _leaf_shares(counts[~split].sum(axis=1), shares)
        waiting, sizes = len(nodes.feature) + np.flatnonzero(~ends), children[~ends].sum(axis=1)
        nodes = Trees(
            np.append(nodes.feature, np.where(ends, LEAF, WAITING).astype(np.int16)),
            np.append(nodes.cut, np.zeros(len(children), np.uint8)),
            np.append(nodes.child, place),
        )
        if not len(waiting):
            break
    rows.unpersist()
    dealt.unpersist()
    return ForestModel(features, bounds, trees, nodes, np.concatenate(shares))


def _bin_bounds(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Ascending bounds between the bins of each feature, from the counts of all its values.

    Up to ``bins`` distinct values have a bin each.  More are dealt to bins of like
    weight, where no value weighs more than a bin's share of the rows, so that a very
    common value leaves bins for the others.
    """
    whole = Window.partitionBy("feature")
    ordered = whole.orderBy("value")
    weight = F.least(F.col("n"), F.sum("n").over(whole) / bins)
    before = F.sum("weight").over(ordered) - F.col("weight")
    bin_of = F.when(F.count("value").over(whole) <= bins, F.row_number().over(ordered) - 1).otherwise(
        F.least(F.floor(before / F.sum("weight").over(whole) * bins), F.lit(bins - 1))
    )
    found = (
        rows.select(F.posexplode("features").alias("feature", "value"))
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("weight", weight)
        .withColumn("bin", bin_of)
        .groupBy("feature", "bin")
        .agg(F.min("value").cast("double").alias("low"), F.max("value").cast("double").alias("high"))
        .orderBy("feature", "bin").toPandas()
    )
    return [(g.high.to_numpy()[:-1] + g.low.to_numpy()[1:]) / 2 for _, g in found.groupby("feature")]


def _bins(values: pd.Series, bounds: list[np.ndarray]) -> np.ndarray:
    """One byte per row and feature: the number of bounds below the value."""
    if not len(values):
        return np.empty((0, len(bounds)), np.uint8)
    columns = np.stack(values.to_list()).T
    return np.stack([np.searchsorted(b, c).astype(np.uint8) for b, c in zip(bounds, columns, strict=True)], axis=1)


def _binned_rows(rows: DataFrame, bounds: list[np.ndarray], resampled: int, seed: int) -> DataFrame:
    """Label, binned features and, with resampling, how often each tree draws the row."""

    def binned(batches):
        from pyspark import TaskContext

        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            draws = rng.poisson(1.0, (len(batch), resampled)).astype(np.uint8)
            yield pd.DataFrame({
                "label": batch["label"],
                "bins": [b.tobytes() for b in _bins(batch["features"], bounds)],
                "draws": [d.tobytes() for d in draws],
            })

    return rows.mapInPandas(binned, "label int, bins binary, draws binary")


def _draw_subsets(rng: np.random.Generator, nodes: int, features: int, size: int) -> np.ndarray:
    """``size`` different features for each node, by Floyd's sampling."""
    drawn = np.empty((nodes, size), np.int16)
    for i, last in enumerate(range(features - size, features)):
        pick = rng.integers(0, last + 1, nodes)
        drawn[:, i] = np.where((drawn[:, :i] == pick[:, None]).any(axis=1), last, pick)
    return drawn


def _leaf_shares(counts: np.ndarray, shares: list[np.ndarray]) -> np.ndarray:
    """Rows of the leaves in the table of class shares, which grows by the mixed ones."""
    place = counts.argmax(axis=1)
    mixed = np.flatnonzero((counts > 0).sum(axis=1) > 1)
    place[mixed] = sum(map(len, shares)) + np.arange(len(mixed))
    shares.append(counts[mixed] / counts[mixed].sum(axis=1, keepdims=True))
    return place


def _gathered(rows: DataFrame, line, trees: int, bins: int, classes: int) -> DataFrame:
    """What the nodes in line need for their splits, by slice: the counts of a large node, the rows of small ones."""

    def gather(batches):
        nodes, drawn, large, slices, starts = line.value
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        part = pd.concat(batches)
        label = part["label"].to_numpy().astype(np.uint8)
        binned = np.frombuffer(b"".join(part["bins"]), np.uint8).reshape(len(part), -1)
        draws = np.frombuffer(b"".join(part["draws"]), np.uint8).reshape(len(part), -1)
        for tree in range(trees):
            end = nodes.ends(binned, tree)
            row = np.flatnonzero(nodes.feature[end] == WAITING)
            if draws.size:
                row = np.repeat(row, draws[row, tree])
            if not len(row):
                continue
            dealt = slices[nodes.child[end[row]]]
            order = np.argsort((dealt - dealt.min()).astype(np.uint16), kind="stable")
            row, dealt = row[order], dealt[order]
            place = nodes.child[end[row]]
            values = binned.ravel()[(row * binned.shape[1])[:, None] + drawn[place]]
            edges = [0, *(np.flatnonzero(np.diff(dealt)) + 1), len(row)]
            found = []
            for a, b in zip(edges, edges[1:]):
                node = (place[a:b] - starts[dealt[a]]).astype(np.uint16)
                if large[place[a]]:
                    counts = _class_counts(node, label[row[a:b]], values[a:b], 1, bins, classes)
                    found.append((dealt[a], None, None, None, counts.astype(np.int32).tobytes()))
                else:
                    found.append((dealt[a], node.tobytes(), label[row[a:b]].tobytes(), values[a:b].tobytes(), None))
            yield pd.DataFrame(found, columns=["slice", "node", "label", "bins", "counts"])

    return rows.mapInPandas(gather, "slice int, node binary, label binary, bins binary, counts binary")


def _best_splits(
    rows: DataFrame, nodes: Trees, trees: int, drawn: np.ndarray, sizes: np.ndarray, bins: int, classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (``LEAF``: none), cut and the class counts of both sides for every node in line."""
    # Neighbours in line share a slice of some SLICE_ROWS rows; a larger node has its own.
    large = sizes > SLICE_ROWS
    fill = np.cumsum(np.where(large, 0, sizes)) // SLICE_ROWS
    new = np.append(True, (np.diff(fill) > 0) | large[1:] | large[:-1])
    slices = np.cumsum(new) - 1
    starts = np.append(np.flatnonzero(new), len(sizes))
    line = rows.sparkSession.sparkContext.broadcast((nodes, drawn, large, slices, starts))

    def split(group):
        _, drawn, large, _, starts = line.value
        first, last = starts[group["slice"].iat[0]:][:2]
        if large[first]:
            counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group["counts"])
            found = [_split_nodes(counts.reshape(classes, 1, -1, bins), drawn[first:last])]
        else:
            node = np.frombuffer(b"".join(group["node"]), np.uint16)
            order = np.argsort(node, kind="stable")
            node, label = node[order], np.frombuffer(b"".join(group["label"]), np.uint8)[order]
            values = np.frombuffer(b"".join(group["bins"]), np.uint8).reshape(len(node), -1)[order]
            found = []
            for a in range(0, last - first, NODES_AT_ONCE):
                n = min(NODES_AT_ONCE, last - first - a)
                i, j = np.searchsorted(node, [a, a + n])
                counts = _class_counts(node[i:j] - a, label[i:j], values[i:j], n, bins, classes)
                found.append(_split_nodes(counts, drawn[first + a:first + a + n]))
        feature, cut, sides = (np.concatenate(x).tobytes() for x in zip(*found))
        return pd.DataFrame({"first": [first], "feature": [feature], "cut": [cut], "sides": [sides]})

    gathered = _gathered(rows, line, trees, bins, classes)
    best = gathered.groupBy("slice").applyInPandas(split, "first int, feature binary, cut binary, sides binary")
    feature, cut = np.full(len(sizes), LEAF, np.int16), np.zeros(len(sizes), np.uint8)
    sides = np.zeros((len(sizes), 2, classes), np.int32)
    for found in best.collect():
        here = slice(found.first, found.first + len(found.cut))
        feature[here] = np.frombuffer(found.feature, np.int16)
        cut[here] = np.frombuffer(found.cut, np.uint8)
        sides[here] = np.frombuffer(found.sides, np.int32).reshape(-1, 2, classes)
    line.destroy()
    return feature, cut, sides


def _class_counts(node, label, values, nodes: int, bins: int, classes: int) -> np.ndarray:
    """Rows by class, node, drawn feature and bin."""
    size = values.shape[1]
    cell = ((label.astype(np.int64) * nodes + node) * size)[:, None] + np.arange(size)
    counts = np.bincount((cell * bins + values).ravel(), minlength=classes * nodes * size * bins)
    return counts.reshape(classes, nodes, size, bins)


def _split_nodes(counts: np.ndarray, drawn: np.ndarray):
    """The split of each node that lowers Gini impurity most, and the class counts on its two sides."""
    upto = counts.cumsum(axis=3).astype(np.float64)
    left, whole = upto[..., :-1], upto[..., -1:]
    n_left, n = left.sum(axis=0), whole.sum(axis=0)
    squares = np.square(left).sum(axis=0), np.square(whole - left).sum(axis=0)
    # Impurity is lowest where the squared class counts over the rows of each side add up to most.
    purity = squares[0] / np.maximum(n_left, 1) + squares[1] / np.maximum(n - n_left, 1)
    nodes, size, cuts = purity.shape
    best = purity.reshape(nodes, -1).argmax(axis=1)
    each, (slot, cut) = np.arange(nodes), np.divmod(best, cuts)
    before = (np.square(whole).sum(axis=0) / n)[:, 0, 0]
    gains = purity[each, slot, cut] > before * (1 + 1e-12)
    low = np.where(gains, left[:, each, slot, cut], whole[:, each, 0, 0])
    sides = np.stack([low, whole[:, each, 0, 0] - low]).transpose(2, 0, 1).astype(np.int32)
    return np.where(gains, drawn[each, slot], LEAF).astype(np.int16), cut.astype(np.uint8), sides
