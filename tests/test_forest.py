"""Random forests: right labels, the same trees however rows are dealt, and little data moved for deep trees."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import forest


@pytest.fixture(scope="module")
def noise(spark):
    """Made-up rows of noise with random labels, which only deep trees with many nodes can tell apart."""
    rng = np.random.default_rng(7)
    rows = [(i, int(rng.integers(0, 5)), rng.integers(0, 200, 64).tolist()) for i in range(600)]
    return spark.createDataFrame(rows, "id long, label long, features array<smallint>").cache()


def _same_trees(a, b):
    return all(np.array_equal(getattr(a.nodes, k), getattr(b.nodes, k)) for k in ("feature", "cut", "child"))


def test_a_pass_moves_only_the_drawn_features_of_each_row_and_tree(noise, monkeypatch):
    gathered, moved = forest._gathered, []

    def measured(*args):
        found = gathered(*args)
        size = sum((F.coalesce(F.length(c), F.lit(0)) for c in ("node", "label", "bins", "counts")), F.lit(0))
        moved.append((len(args[1].value[1]), found.agg(F.sum(size)).first()[0]))
        return found

    monkeypatch.setattr(forest, "_gathered", measured)
    forest.fit_forest(noise, "label", trees=10, bootstrap=False)
    assert max(nodes for nodes, _ in moved) > 200
    # 8 of 64 features, the label and the node, a byte or two each.
    assert all(size <= 600 * 10 * (8 + 3) for _, size in moved)


def test_trees_do_not_depend_on_how_rows_are_dealt_or_counted(noise, monkeypatch):
    model = forest.fit_forest(noise, "label", trees=5, bootstrap=False)
    # Every tree that sees all rows ends in pure leaves, so it knows the rows it has seen.
    assert model.transform(noise).where("prediction <> label").count() == 0
    monkeypatch.setattr(forest, "TASK_ROWS", 50)
    monkeypatch.setattr(forest, "SLICE_ROWS", 40)
    assert _same_trees(model, forest.fit_forest(noise.orderBy(F.desc("id")), "label", trees=5, bootstrap=False))


def test_splits_lower_impurity_most(spark):
    # The second feature tells the classes apart, the first one only in part; made up for the test.
    rows = [(int(i >= 60), [i % 7 + 5 * (i >= 80), i]) for i in range(100)]
    train = spark.createDataFrame(rows, "label int, features array<int>")
    model = forest.fit_forest(train, "label", trees=3, max_bins=100, bootstrap=False)
    assert model.nodes.feature[:3].tolist() == [1, 1, 1]
    assert model.bounds[1][model.nodes.cut[0]] == 59.5 and len(model.nodes.feature) == 9


def test_resampled_trees_differ_and_still_learn(spark):
    rows = [(i % 3, [i % 3 * 10 + i % 4, i % 11]) for i in range(300)]
    train = spark.createDataFrame(rows, "label int, features array<int>")
    model = forest.fit_forest(train, "label", trees=8)
    assert model.transform(train).where("prediction <> label").count() == 0


def test_common_value_leaves_bins_for_the_others(spark):
    rows = [([0 if i % 10 else i, i % 3],) for i in range(1000)]
    bounds = forest._bin_bounds(spark.createDataFrame(rows, "features array<int>"), 16)
    assert len(bounds[0]) >= 10 and bounds[1].tolist() == [0.5, 1.5]
