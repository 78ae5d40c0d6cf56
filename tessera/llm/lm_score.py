"""Probability of texts under a language model that mixes hashed-context bit predictors.

A token is coded as a few binary decisions: does it repeat what followed the previous word last
time; did it occur in the text before; and, bit by bit, how frequent is it in the training texts.
What is left, which of the words in question it is, has the share of that word's count.  Several
predictors give each bit a probability from what the training texts did in the same hashed
context.  Weights, one set for each kind of decision, combine them on the logistic scale and are
refined after every bit of a text, so the model adapts to it.

Word counts come from all training texts.  Documents are read in blocks; a block asks for the
counts of its own distinct words only, so no task ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.texts import hand_over
from tessera.session import run_dir

#: Frequency classes of words: the bit length of the count, in wider steps where the largest count needs them.
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
#: Decisions: followed as before, seen before, and the inner nodes of the tree of classes.
FOLLOWS, SEEN, TREE = 0, 1, 2
NODES = TREE + CLASSES - 1
#: Hashed contexts of each predictor.
SLOTS = 4096
PREDICTORS = 4
#: Step of the weights after each bit, and their start.
RATE, START = 0.02, 0.3
#: Hash of the token that ends each text; no word hashes to it but by chance.
END = np.int64(1)
#: Characters of the texts that are read as one block.
BLOCK = 8_000_000

_CODED = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_bytes": pa.int64(),
        "tokens": pa.binary(),
        "words": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)


def code_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes; the tokens of all texts as indices into them; the end of each text."""
    folded = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    split = pc.ascii_split_whitespace(folded)
    coded = split.flatten().dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()]
    words = np.append(np.array(hashes, dtype="u8").view("i8"), END)
    at, ends = coded.indices.to_numpy(), split.offsets.to_numpy()[1:]
    tokens = np.insert(at.astype("i4"), ends, len(words) - 1)
    ends = ends + np.arange(1, len(ends) + 1)
    blank = np.flatnonzero(pc.equal(folded, "").to_numpy(zero_copy_only=False))
    if len(blank):  # an empty text was split into one empty word
        tokens = np.delete(tokens, ends[blank] - 2)
        ends = ends - np.searchsorted(blank, np.arange(len(ends)), side="right")
    return words, tokens, ends


def word_class(length: np.ndarray | int, widest: int) -> np.ndarray | int:
    """The class of words whose count has this bit length, if the largest count has ``widest`` bits."""
    return -(-length * (CLASSES - 1) // max(widest, CLASSES - 1))


def decisions(tokens: np.ndarray, ends: np.ndarray, counts: np.ndarray, mass: np.ndarray, widest: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's decisions in a byte, and the log10 share of the word among those in question.

    ``counts``: training count of each word; ``mass``: sum of count + 1 over the words of each
    class; ``widest``: bit length of the largest count.
    """
    sizes = np.diff(ends, prepend=0)
    starts = np.repeat(ends - sizes, sizes)
    place = np.arange(len(tokens)) - starts
    key = np.repeat(np.arange(len(ends)), sizes) * (len(counts) + 1) + tokens
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    before, last = np.empty(len(order), "i8"), np.full(len(order), -1)
    before[order] = np.arange(len(order)) - first  # times that the text had the word so far
    last[order[1:]] = np.where(fresh[1:], -1, order[:-1])

    previous = np.append(-1, last[:-1])[: len(last)]
    foretold = (place > 0) & (previous >= 0)
    follows = foretold & (tokens[np.where(foretold, previous + 1, 0)] == tokens)
    seen = before > 0
    count = counts[tokens]
    kind = word_class(np.frexp(count.astype("f8"))[1].astype("i8"), widest)
    share = np.where(seen, before / np.maximum(place, 1), (count + 1) / mass[kind])
    code = kind | foretold << CLASS_BITS | follows << CLASS_BITS + 1 | seen << CLASS_BITS + 2
    return code.astype("u1"), np.where(follows, 0.0, np.log10(share))


def contexts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed context of every token for each predictor: nothing, the last, the last two, the last three tokens."""
    place = np.arange(len(codes)) - np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    found = np.zeros((PREDICTORS, len(codes)), dtype="u4")
    for back in range(1, PREDICTORS):
        earlier = np.where(place >= back, np.append(np.zeros(back, "u1"), codes)[: len(codes)].astype("u4") + 1, 0)
        found[back] = (found[back - 1] * np.uint32(0x2C1B3C6D) + earlier) * np.uint32(0x9E3779B1)
    return (found >> np.uint32(20)).astype("i4")


def bits(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level of decisions: which tokens take one, at which node, and its outcome."""
    kind = codes & (CLASSES - 1)
    foretold, follows, seen = (codes >> CLASS_BITS + k & 1 for k in range(3))
    yield foretold > 0, np.full(len(codes), FOLLOWS), follows
    yield follows == 0, np.full(len(codes), SEEN), seen
    node = np.ones(len(codes), dtype="i8")
    for level in range(CLASS_BITS - 1, -1, -1):
        bit = kind >> level & 1
        yield (follows | seen) == 0, TREE - 1 + node, bit
        node = 2 * node + bit


def observe(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often each outcome followed in each predictor's contexts."""
    found = contexts(codes, ends)
    table = np.zeros(PREDICTORS * NODES * SLOTS * 2)
    for taken, node, bit in bits(codes):
        for k in range(PREDICTORS):
            cell = ((k * NODES + node[taken]) * SLOTS + found[k][taken]) * 2 + bit[taken]
            table += np.bincount(cell, minlength=len(table))
    return table


def stretched(table: np.ndarray) -> np.ndarray:
    """Log odds of a set bit for each predictor, node and context."""
    zeros, ones = table.reshape(PREDICTORS, NODES, SLOTS, 2).transpose(3, 0, 1, 2) + 0.4
    return np.log(ones / zeros)


def mix(codes: np.ndarray, ends: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """log10 probability of each text's decisions; all texts advance together, token by token."""
    sizes = np.diff(ends, prepend=0)
    order = np.argsort(-sizes, kind="stable")
    starts, alive = (ends - sizes)[order], len(order) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    found, levels = contexts(codes, ends), list(bits(codes))
    weights = np.full((len(order), NODES, PREDICTORS), START)
    total, each = np.zeros(len(order)), np.arange(PREDICTORS)
    for step, n in enumerate(alive):
        at = starts[:n] + step
        for taken, node, bit in levels:
            row = np.flatnonzero(taken[at])
            if not len(row):
                continue
            here = at[row]
            nodes, outcome = node[here], bit[here]
            inputs = odds[each, nodes[:, None], found[:, here].T]
            used = weights[row, nodes]
            p = 1 / (1 + np.exp(-np.clip((used * inputs).sum(axis=1), -12, 12)))
            total[row] += np.log10(np.where(outcome, p, 1 - p))
            weights[row, nodes] = used + (RATE * (outcome - p))[:, None] * inputs
    result = np.empty(len(order))
    result[order] = total
    return result


def _coded(docs: DataFrame, doc_id: str, text: str, held_out: Column) -> DataFrame:
    """Texts as word indices, and for each block of texts a row with its words and their training counts."""

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _CODED], schema=_CODED)

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(part["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *np.flatnonzero(np.diff(sizes // BLOCK)) + 1, len(part)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                some = part.slice(start, end - start)
                words, tokens, ends = code_block(pa.array(some["text"].to_pylist(), pa.large_string()))
                held = some["held_out"].to_numpy(zero_copy_only=False)
                counts = np.bincount(tokens[np.repeat(~held, np.diff(ends, prepend=0))], minlength=len(words))
                texts = [t.astype("<i4").tobytes() for t in np.split(tokens, ends[:-1])]
                block = xxhash.xxh64_intdigest(b"".join(texts) + words.tobytes() + repr(some["doc_id"].to_pylist()).encode()) >> 1
                yield rows(
                    block=pa.repeat(pa.scalar(block, pa.int64()), len(some)),
                    doc_id=some["doc_id"],
                    held_out=some["held_out"],
                    n_bytes=pc.fill_null(pc.binary_length(some["text"]), 0).cast("int64"),
                    tokens=pa.array(texts, pa.binary()),
                )
                yield rows(block=pa.array([block], pa.int64()), words=pa.array([words], _CODED.field("words").type), counts=pa.array([counts], _CODED.field("counts").type))

    columns = [F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")]
    return docs.select(columns).mapInArrow(code, from_arrow_schema(_CODED))


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text; those where ``held_out`` is true teach the model nothing.

    Tokens are the words between white space, with A-Z lower-cased, and one end.  Returns
    ``doc_id``, ``held_out``; ``n_tokens``; ``n_known``, tokens that the training texts have;
    ``train_tokens``, all tokens of the training texts; ``base_score``, the log10 probability by
    word counts with add-one smoothing; ``score``, that by the mixed model; ``bits_per_byte``.
    A null text is empty, and has its end token only.
    """
    spark = docs.sparkSession
    hand_over(spark, 10_000)  # a block with more texts asks for fewer counts
    base = run_dir(spark, "lm_score")
    _coded(docs, doc_id, text, held_out).write.parquet(f"{base}/coded")
    coded = spark.read.parquet(f"{base}/coded")

    words = coded.where("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("block", "at", "w.*")
    words.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("count")).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    length = F.when(F.col("count") == 0, 0).otherwise(F.length(F.bin("count")))
    classes = counts.groupBy(length.alias("length")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
    n, v = (sum(r[c] for r in classes if r["length"]) for c in ("n", "v"))
    widest = max((r["length"] for r in classes), default=0)
    mass = np.zeros(CLASSES)
    for r in classes:
        if r["length"]:
            mass[word_class(r["length"], widest)] += r["n"] + r["v"]
    mass = np.maximum(mass, 1)

    def decide(texts: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(asked), "i8")
        known[asked["at"]] = asked["count"]
        tokens = np.frombuffer(b"".join(texts["tokens"]), "<i4")
        sizes = texts["tokens"].str.len().to_numpy("i8") // 4
        ends = np.cumsum(sizes)
        codes, shares = decisions(tokens, ends, known, mass, widest)
        had, firsts = known[tokens], ends - sizes
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_bytes": texts["n_bytes"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((had > 0).astype("i8"), firsts),
                "base_score": np.add.reduceat(np.log10((had + 1) / (n + v + 1)), firsts),
                "share": np.add.reduceat(shares, firsts),
                "codes": [c.tobytes() for c in np.split(codes, ends[:-1])],
            }
        )

    asked = words.withColumnRenamed("words", "word").join(counts, "word").select("block", "at", "count")
    texts = spark.read.parquet(f"{base}/coded").where("words is null").select("block", "doc_id", "held_out", "n_bytes", "tokens")
    decided = texts.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        decide, "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, share double, codes binary"
    )
    decided.write.parquet(f"{base}/decided")
    decided = spark.read.parquet(f"{base}/decided")

    def observed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(PREDICTORS * NODES * SLOTS * 2)
        for part in parts:
            table += observe(np.frombuffer(b"".join(part["codes"]), "u1"), np.cumsum(part["codes"].str.len().to_numpy("i8")))
        cells = np.flatnonzero(table)
        yield pd.DataFrame({"cell": cells, "n": table[cells]})

    table = np.zeros(PREDICTORS * NODES * SLOTS * 2)
    seen = decided.where("not held_out").select("codes").mapInPandas(observed, "cell long, n double")
    cells = seen.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most as many rows as the table has cells
    table[cells["cell"]] = cells["n"]
    shared = spark.sparkContext.broadcast(stretched(table).astype("f4"))

    @F.pandas_udf("double")
    def mixed(codes: pd.Series) -> pd.Series:
        return pd.Series(mix(np.frombuffer(b"".join(codes), "u1"), np.cumsum(codes.str.len().to_numpy("i8")), shared.value))

    scored = decided.withColumn("score", F.col("share") + mixed("codes")).withColumn("train_tokens", F.lit(int(n)).cast("long"))
    bits_per_byte = -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))
    return scored.withColumn("bits_per_byte", bits_per_byte).drop("n_bytes", "share", "codes")
