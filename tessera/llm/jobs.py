"""The text operators applied to the tables of a corpus folder.

Each job takes ``(spark, base_dir)`` and reads the Parquet tables ``documents``, ``pages``,
``benchmark`` and ``labels`` below ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    licenses,
    lm_score,
    merkle,
    near_dedup,
    packing,
    repeats,
    token_counts,
    toxicity,
    turn_repair,
    warc,
)
from tessera.session import run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the one that stays of those with its text."""
    return exact_dedup.duplicate_groups(_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, its group of near duplicates by two-word shingles."""
    return near_dedup.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=2)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is held out from training."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    grammar = toxicity.learn_grammar(docs, labels.where(_fold("doc_id", 5) != 0))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), grammar, into="score").select(
        "doc_id",
        F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items."""
    docs, benchmark = _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark")
    found = decontaminate.benchmark_overlap(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan_licences(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.extract_text(_table(spark, base_dir, "pages").select("page_id", "url", "html")).drop("html")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records that the archives hold."""
    path = run_dir(spark, "page_archives")
    warc.write_archives(_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).drop("payload")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each document under a model that a seventh of the documents is held out from."""
    return lm_score.score_texts(_table(spark, base_dir, "documents"), _fold("doc_id", 7) == 2)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and repaired digest of every conversation whose ``conv_id`` is in ``conversations``.

    A conversation without turns has no faults and an empty repair.
    """
    report, repaired = turn_repair.repair_conversations(turns)
    known = conversations.select(F.col("conv_id").alias("id")).distinct()
    digests = turn_repair.conversation_digests(repaired).withColumnRenamed("conv_id", "of")
    found = known.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("of")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def document_manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Merkle manifest of documents, and whether the texts in the column ``received`` agree with it."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.withColumn("received_leaf", merkle.leaf(*fields, received))
    found = merkle.manifest(leaves, [*fields, "text"], carry=["received_leaf"])
    beside = F.flatten(F.transform("proof", lambda level: F.array(level["left"], level["right"])))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        merkle.fold("received_leaf", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def unique_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    found = repeats.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    kept = F.sha2("unique.text", 256).alias("kept_sha256")
    return found.select("doc_id", "unique.n_words", "unique.n_removed", kept)
