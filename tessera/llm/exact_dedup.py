"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  Only 32-byte SHA-256 digests travel: texts are read once and
never shuffled.

The index works like an extendible hash file.  A directory has one slot for each
value of the digest's leading 16 bits.  It starts as one bucket and doubles while
some bucket holds more than ``capacity`` digests, so each bucket covers a key
range as narrow as its fill needs.  Owner tasks write consecutive key ranges, and
within a bucket equal leading bits chain: the whole digest is compared.

Copies are counted before the shuffle, so one text that makes up a third of the
rows reaches the index as a few partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import fold_case
from tessera.session import run_dir

#: Leading digest bits that the directory can tell apart; it has 2**16 slots at most.
DIRECTORY_BITS = 16


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the SHA-256 of its folded text."""
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(fold_case(F.col(text)), 256)).alias("digest")
    )


def _slot() -> F.Column:
    return F.conv(F.hex(F.substring("digest", 1, DIRECTORY_BITS // 8)), 16, 10).cast("int")


def directory(chains: DataFrame, capacity: int) -> DataFrame:
    """Map every slot to its bucket, the first slot of the widest range within ``capacity``.

    A range that is still overfull at full depth keeps its own bucket, whatever its size.
    """
    slots = chains.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))))
    first = F.expr(f"shiftleft(shiftright(slot, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)")
    levels = levels.withColumn("bucket", first)
    fill = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("fill"))
    fits = fill.where((F.col("fill") <= capacity) | (F.col("depth") == DIRECTORY_BITS))
    return (
        levels.join(fits, ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min_by(F.struct("bucket", "depth"), "depth").alias("at"))
        .select("slot", "at.bucket", "at.depth")
    )


def build_index(entries: DataFrame, path: str, capacity: int = 100_000) -> DataFrame:
    """Write the index of ``entries`` (see :func:`digests`) to ``path`` and read it back.

    One row per distinct text: ``bucket``, ``depth``, ``digest``, ``keep_id`` (the
    largest document id) and ``group_size``.
    """
    chains = entries.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    slots = F.broadcast(directory(chains, capacity))  # 2**16 rows at most
    (
        chains.withColumn("slot", _slot())
        .join(slots, "slot")
        .repartitionByRange("bucket", "digest")
        .sortWithinPartitions("bucket", "digest")
        .select("bucket", "depth", "digest", "keep_id", "group_size")
        .write.parquet(path)
    )
    return entries.sparkSession.read.parquet(path)


def duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 100_000
) -> DataFrame:
    """Which document stands for each document's text.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.  The largest id of equal texts stays.  Rows without an id
    stay only if no row of their text has one; rows that repeat an id share its fate.
    An empty table gives an empty result.
    """
    base = run_dir(docs.sparkSession, "exact_dedup")
    digests(docs, doc_id, text).write.parquet(f"{base}/entries")
    entries = docs.sparkSession.read.parquet(f"{base}/entries")
    index = build_index(entries, f"{base}/index", capacity)
    return entries.join(index, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, one that has the largest id.

    Rows are told apart by id and text: another text under the same id is not touched, and of
    rows that repeat both, any one stays.
    """
    keys = ["__id", "__digest"]
    groups = duplicate_groups(docs, doc_id, text).groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    groups = groups.agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    rows = docs.withColumn("__row_digest", F.sha2(fold_case(F.col(text)), 256))
    same = F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__row_digest") == F.col("__digest"))
    single = rows.join(groups.where("not kept or n > 1").select(keys), same, "left_anti")
    repeated = rows.join(groups.where("kept and n > 1").select(keys), same, "left_semi")
    return single.union(repeated.dropDuplicates([doc_id, "__row_digest"])).drop("__row_digest")
