"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from tessera.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def table(spark, rows):
    """A table with columns whose names the manifest uses itself."""
    return spark.createDataFrame([(*r, "t", 3) for r in rows], "doc_id long, lang string, text string, tree string, rank int")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9, "é": 1}, {"a": 512, "b": 4097, "c": 65}, {f"g{i}": 1 for i in range(70)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    found = merkle.manifest(table(spark, rows).repartition(7), ["doc_id", "text"])
    found = found.withColumn("folded", merkle.fold("leaf", "proof")).drop("proof").collect()
    assert len(found) == len(rows)

    def leaf(i: int) -> str:
        return digest(f"{len(str(i))}:{i}", f"{len(f'text {i}')}:text {i}")

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [top([leaf(i) for i in range(sizes[lang])]) for lang in langs]
    assert {r["subroot"] for r in found} == set(subroots)
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {top(subroots)}


def test_changed_rows_are_found_and_odd_rows_hashed(spark):
    rows = [(1, "en", "One"), (1, "en", "One"), (1, "en", "Other"), (None, "en", None), (2, None, ""), (3, None, "é" * 50_000)]
    docs = table(spark, rows).selectExpr("*", "lower(text) as sent").withColumn("sent", merkle.leaf("doc_id", "sent"))
    found = merkle.manifest(docs, ["doc_id", "text"], carry=["sent"])
    same = [(r["doc_id"], r["ok"]) for r in found.select("doc_id", (merkle.fold("sent", "proof") == merkle.fold("leaf", "proof")).alias("ok")).collect()]
    assert sorted(same, key=str) == [(1, False), (1, False), (1, False), (2, True), (3, True), (None, True)]
    assert digest("-", "-") in {r["leaf"] for r in found.collect()}


def test_no_rows(spark):
    assert merkle.manifest(table(spark, []), ["doc_id", "text"]).count() == 0
