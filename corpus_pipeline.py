"""Turn a folder of documents into packed training sequences.

Toxic documents, exact copies, near copies and documents with benchmark passages are left out
one after another; what remains is packed.  Each stage takes ``(spark, docs, sf_dir)``, works on
all that the stage before kept, and returns rows with the columns of ``documents``; the last
returns the places of the documents' pieces in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from tessera.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a grammar learned from the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that benchmark passages make up a twentieth of."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = run_dir(spark, "corpus_pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{step}")
        docs = spark.read.parquet(f"{base}/{step}")
    return docs
