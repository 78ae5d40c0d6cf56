"""Removal of repeated passages against a count of all windows, on invented words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm import repeats

SCHEMA = "doc_id long, text string, uid string, words int, start int"


def documents(spark, rows):
    """A table with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "u", 1, 2) for i, t in rows], SCHEMA)


def expected(rows, window):
    """Kept text of every row, by counting each window."""
    texts = [(text or "").encode().split() for _, text in rows]
    windows = Counter(tuple(t[s : s + window]) for t in texts for s in range(len(t) - window + 1))
    kept = []
    for (i, _), t in zip(rows, texts):
        gone = {s + k for s in range(len(t) - window + 1) if windows[tuple(t[s : s + window])] > 1 for k in range(window)}
        kept.append((i, len(t), len(gone), b" ".join(w for k, w in enumerate(t) if k not in gone).decode()))
    return sorted(kept, key=str)


def found(docs, **parameters):
    rows = repeats.remove_repeats(docs, **parameters).select("doc_id", "unique.*").collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_count_of_all_windows(spark, seed):
    rng = random.Random(seed)
    shared = [[f"s{rng.randrange(9)}" for _ in range(rng.randint(5, 60))] for _ in range(6)]
    rows = []
    for i in range(120):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(passage) + 1), 2))
            at = rng.randint(0, len(text))
            text[at:at] = passage[a:b]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    assert found(documents(spark, rows).repartition(5), window=10, gram=4) == expected(rows, 10)


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(40))
    chorus = "a b c d e f g " * 3_000
    rows = [(1, None), (2, ""), (3, "short"), (3, "short"), (4, line), (4, line), (None, f"x {line} y"), (5, line.upper()), (6, chorus), (7, "é " * 35)]
    left = found(documents(spark, rows))
    assert left == expected(rows, 35)
    assert (None, 42, 40, "x y") in left and (6, 21_000, 21_000, "") in left


def test_windows_that_the_first_occurrence_lacks(spark):
    """The shared four words stand first where their neighbours differ."""
    rows = [(1, "p q r s 1 2 3 4 t u v w"), *[(i, "a b c 1 2 3 4 d e f") for i in (2, 3)]]
    assert found(documents(spark, rows).coalesce(1), window=8, gram=4) == expected(rows, 8)


def test_busy_shards_are_read_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "READ_TOGETHER", 500)
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(i, f"b{i} {passage} e{i}") for i in range(60)]
    assert found(documents(spark, rows), window=10, gram=4) == expected(rows, 10)


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
