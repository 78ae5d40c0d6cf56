"""Pack tokenised documents into sequences of a fixed length, planned on a length histogram.

1. Documents are tokenised once and cut into pieces of at most ``capacity`` tokens.
2. The histogram of piece lengths, ``capacity`` rows at most, goes to the Spark driver.
   Best-fit-decreasing runs over its counts: each step fixes the contents of one
   sequence and repeats them for as many sequences as the counts allow.  The plan's
   size depends on the capacity, not on the number of documents.
3. Every piece gets its rank among the pieces of its length and takes the slot that
   the plan gives to that rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over, in_slices
from tessera.llm.word_tokens import word_encoder
from tessera.session import run_dir

#: Id that ends every document.
END = 1
#: Characters whose words a task looks up together.
ENCODED_TOGETHER = 16_000_000
#: Pieces that one task ranks, about.
RANKED_TOGETHER = 500_000


def cut(ids: np.ndarray, capacity: int) -> Iterator[np.ndarray]:
    """Consecutive pieces of ``ids``, each of ``capacity`` ids but for the last."""
    for start in range(0, len(ids), capacity):
        yield ids[start : start + capacity]


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Tokenise ``docs`` and return a row for each piece, without its ids but with their CRC-32."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def tokenised(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(shared.value)
        end = np.array([END], dtype="<u4")
        for part in parts:
            found = (ids for some in in_slices(part, ENCODED_TOGETHER) for ids in encoder.encode(some))
            documents = (np.concatenate([ids, end]) for ids in found)
            yield pd.Series(
                [[{"length": len(p), "ids_crc32": zlib.crc32(p.tobytes())} for p in cut(ids, capacity)] for ids in documents]
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(tokenised(F.col(text))).alias("piece", "p")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.length", "p.ids_crc32"
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing over the counts of piece lengths.

    Each row deals out the slots of one length from rank ``first`` on: ``copies``
    pieces side by side from ``offset`` on in each sequence from ``sequence`` on.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    used = np.zeros_like(left)
    rows, sequence = [], 0
    while (lengths := np.flatnonzero(left)).size:
        contents, offset, repeats = [], 0, int(left.max())
        while lengths.size and lengths[0] <= capacity - offset:
            length = int(lengths[np.searchsorted(lengths, capacity - offset, side="right") - 1])
            copies = int(min(left[length], (capacity - offset) // length))
            contents.append((length, copies, offset))
            repeats = min(repeats, int(left[length]) // copies)
            offset += copies * length
            lengths = lengths[lengths < length]
        for length, copies, at in contents:
            rows.append((length, int(used[length]), copies, sequence, at))
            used[length] += repeats * copies
            left[length] -= repeats * copies
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).astype("int64")


def ranked(table: DataFrame, total: int) -> DataFrame:
    """Add ``rank``, from 0 among the rows of each length, without gathering a length in one task."""
    shards = 1 + total // RANKED_TOGETHER * 8
    table = table.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    counts = table.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    rows = table.withColumn("place", F.row_number().over(within) - 1)
    return rows.join(offsets, ["length", "shard"]).withColumn("rank", F.col("before") + F.col("place"))


def _slot(plan: pd.DataFrame, table: DataFrame) -> Column:
    plan = plan.sort_values(["length", "first"], ignore_index=True)
    shared = table.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        keys = np.rec.fromarrays([plan["length"], plan["first"]], names="length,first")
        wanted = np.rec.fromarrays([length.to_numpy("int64"), rank.to_numpy("int64")], names="length,first")
        at = plan.iloc[np.searchsorted(keys, wanted, side="right") - 1].reset_index(drop=True)
        copy = rank - at["first"]
        return pd.DataFrame(
            {"sequence_id": at["sequence"] + copy // at["copies"], "offset": at["offset"] + copy % at["copies"] * length}
        )

    return slot(F.col("length"), F.col("rank"))


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign every piece of every document a place in a sequence of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``.  A null or empty text is the end token alone; rows that repeat an
    id are packed as documents of their own; an empty table gives an empty result.
    ``tokenizer_file`` defaults to the word-level BPE file in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    hand_over(spark)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_dir(spark, "packing")
    pieces(docs, tokenizer_file, capacity, doc_id, text).write.parquet(path)
    table = spark.read.parquet(path)
    histogram = {r["length"]: r["n"] for r in table.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slot(plan_slots(histogram, capacity), table)
    return (
        ranked(table, sum(histogram.values()))
        .withColumn("slot", slots)
        .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")
    )
