"""Exact and near duplicates, benchmark passages and toxicity on small invented texts."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest

from tessera.llm import decontaminate, exact_dedup, near_dedup, toxicity
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, bucket string, node int, cluster int"


def documents(spark, rows):
    """A table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", 1, 2) for i, t in rows], SCHEMA)


def invented(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_exact_duplicates_fold_ascii_only_and_keep_the_largest_id(spark):
    rows = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 200_000), (None, "alone")]
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(documents(spark, rows), capacity=1).collect()}
    assert len(found) == len(rows)
    assert {i: r["keep_id"] for i, r in found.items()} == {1: 9, 2: 9, 9: 9, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7, None: None}
    assert found[1]["group_size"] == 3 and not found[1]["kept"] and found[9]["kept"]
    assert found[2]["text_sha256"] == hashlib.sha256(b"same text").hexdigest()
    left = exact_dedup.drop_duplicates(documents(spark, rows))
    assert left.columns == documents(spark, rows).columns
    assert {r["doc_id"] for r in left.collect()} == {9, 3, 4, 6, 7, None}


def test_exact_duplicates_with_repeated_ids_and_rows_lose_no_text(spark):
    rows = [(5, "a"), (5, "b"), (9, "A"), (7, "c"), (7, "C"), (7, "c"), (None, "b"), (None, "d"), (None, "d"), (8, None), (8, "")]
    left = exact_dedup.drop_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in left) == [(0, "d"), (5, "b"), (7, "c"), (8, ""), (9, "a")]


def test_directory_splits_overfull_buckets(spark):
    entries = exact_dedup.digests(documents(spark, [(i, f"text {i}") for i in range(400)]))
    chains = entries.groupBy("digest").count()
    slots = exact_dedup.directory(chains, capacity=50).collect()
    sizes = {}
    for r in slots:
        sizes[r["bucket"], r["depth"]] = sizes.get((r["bucket"], r["depth"]), 0) + 1
    assert sum(sizes.values()) == len(slots) and len(sizes) > 8 and max(sizes.values()) <= 50


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert near_dedup.near_duplicate_groups(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(none, benchmark).count() == 0
    grammar = toxicity.learn_grammar(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(none, grammar).count() == 0


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(rows, size: int) -> dict[int, int]:
    """Brute force over all pairs."""
    sets, root = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("together", [500, 8])
def test_near_duplicates_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(near_dedup, "TOGETHER", together)
    rng, rows = random.Random(5), [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE"), (1005, "One two")]
    for group in range(6):
        base = invented(group, 120)
        for _ in range(3 + 8 * group):
            words = [w if rng.random() > 0.04 else f"x{rng.randrange(10**6)}" for w in base]
            rows.append((len(rows), " ".join(words)))
    found = near_dedup.near_duplicate_groups(documents(spark, rows), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(rows, 2)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(shingles(t, 2)) for i, t in rows}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_without_an_id_stay(spark):
    text = " ".join(invented(1, 50))
    left = near_dedup.drop_near_duplicates(documents(spark, [(3, text), (2, text), (None, text), (2, text)]))
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 2, 2]


def test_near_duplicates_with_a_repeated_id_lose_no_text(spark):
    one, other = (" ".join(invented(seed, 50)) for seed in (1, 2))
    left = near_dedup.drop_near_duplicates(documents(spark, [(5, one), (5, other), (3, other), (6, one)]))
    assert {r["text"] for r in left.collect()} == {one, other}


@pytest.mark.parametrize("together", [500, 8])
def test_near_copies_meet_in_a_band_full_of_dissimilar_sets(spark, monkeypatch, together):
    monkeypatch.setattr(near_dedup, "TOGETHER", together)
    rng = np.random.default_rng(2)
    short = rng.integers(0, 2**15, (32, 4), dtype="u2")
    other = short.copy()
    other[[k for k in range(32) if k not in (0, 5, 9)], 0] += 1  # equal in three bands, and in three of four registers elsewhere
    rows = [(0, short.tobytes(), 100), (1, other.tobytes(), 100)]
    for i in range(40):
        longer = rng.integers(2**15, 2**16, (32, 4), dtype="u2")
        shared = [0] + [5] * (i < 12) + [9] * (i >= 28)
        longer[shared] = short[shared]
        rows.append((2 + i, longer.tobytes(), 280))
    nodes = spark.createDataFrame(rows, "node long, registers binary, n_shingles long")
    assert [{r["pivot"], r["node"]} for r in near_dedup.related_pairs(nodes).collect()] == [{0, 1}]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(0, 2**63, n, dtype="u8") for n in (3000, 500, 1500))
    registers = [np.frombuffer(near_dedup.sketch(np.concatenate([common, x])), "<u2")[None] for x in (a, b)]
    assert near_dedup.likely_similarity(*registers, np.array([3500]), np.array([4500]))[0] == pytest.approx(0.6, abs=0.12)


def test_components_of_a_path_and_a_star(spark):
    edges = [*pairwise(range(40)), *((100, i) for i in range(101, 130)), (200, 200), (5, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(40)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("block_words", [20, 200_000])
def test_benchmark_passages_match_brute_force(spark, block_words):
    items = [(1, " ".join(invented(1, 40))), (2, "Just four words, here"), (3, None), (4, "..."), (None, "lone"), (1, "again and again")]
    passage = items[0][1].split()
    rows = [
        (1, " ".join([*invented(2, 20), *passage[5:30], *invented(3, 9)])),
        (2, " ".join(passage[:12])),
        (3, "JUST-four words here! just four words here"),
        (4, None),
        (5, "a lone word " + " ".join(invented(4, 60))),
        (6, "again and again and again"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(documents(spark, rows), benchmark, block_words=block_words).select("doc_id", "overlap.*")
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()} == {
        1: (54, 25, ["1"], True),
        2: (12, 0, [], False),
        3: (8, 8, ["2"], True),
        4: (0, 0, [], False),
        5: (63, 1, [""], False),
        6: (5, 5, ["1"], True),
    }


def test_clauses_weigh_targets_negation_and_reports():
    grammar = toxicity.Grammar({}, -2.0)
    score = lambda text: toxicity.score_text(text, grammar, {})
    assert score("You are an idiot.") > score("What an idiot.") > 0.5
    assert score("He is not an idiot.") < 0.5 and score(None) == score("") < 0.5
    assert score("He said you idiot.") < score("You idiot.")
    assert score("I will hurt you.") > 0.5 > score("It will hurt.")


def test_single_matches_do_not_make_a_long_text_toxic():
    """The texts are made up for this test."""
    grammar = toxicity.Grammar({}, -2.0)
    plain = "The council met again on a quiet morning. " * 40
    for match in ("They left that trash behind.", "That was a stupid mistake.", "We will beat them on Sunday."):
        assert toxicity.score_text(plain + match, grammar, {}) < 0.5 < toxicity.score_text(match, grammar, {})
        assert toxicity.score_text((plain + match) * 20, grammar, {}) < 0.5
    assert toxicity.score_text("You stupid idiot. " * 100, grammar, {}) > 0.5


def test_threats_and_addressed_insults_count_in_texts_of_any_length():
    """The texts are made up for this test."""
    grammar = toxicity.Grammar({}, -2.0)
    plain = "The council met again on a quiet morning. " * 400
    for match in ("I will kill you.", "You are an idiot."):
        assert toxicity.score_text(plain + match, grammar, {}) > 0.5


def test_negation_covers_its_clause_and_set_phrases_are_literal():
    """The texts are made up for this test."""
    score = lambda text: toxicity.score_text(text, toxicity.Grammar({}, -2.0), {})
    for clean in ("I am not saying you are an idiot.", "They took out the trash.", "These clown fish are not dumb animals."):
        assert score(clean) < 0.5
    for toxic in ("You are not clever, you idiot.", "He is not clever but an idiot.", "They are trash."):
        assert score(toxic) > 0.5


def test_a_learned_insult_counts_once():
    """The insult is invented for this test."""
    grammar = toxicity.Grammar({"zork": 1.5}, -2.0)
    assert toxicity.score_text("zorky. " * 50, grammar, {}) == toxicity.score_text("zorky.", grammar, {}) < 0.5


def test_clean_labelled_texts_lower_built_in_insults(spark):
    """The texts are made up for this test."""
    rows = [(i, " ".join([*invented(i, 30), "trash" if i % 4 else "moron"])) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(documents(spark, rows), labels)
    assert grammar.insult("trash") < 0.5 and grammar.insult("moron") >= grammar.insult("idiot") == toxicity.INSULT_WEIGHT


def test_insults_are_learned_from_labels(spark):
    """The insults are invented for this test: 'zork' with any ending."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        words, toxic = invented(i, 60), i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = "zork" + rng.choice(["ing", "ed", "s", "le"])
        rows.append((i, " ".join(w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words)))
        labels.append((i, int(toxic)))
    grammar = toxicity.learn_grammar(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert grammar.insult("zorkation") > 0 and grammar.insult("wabc") == 0
    fresh = documents(spark, [(1, "so zorky of them"), (2, "quite fine"), (3, None)])
    assert {r["doc_id"] for r in toxicity.drop_toxic(fresh, grammar).collect()} == {2, 3}
