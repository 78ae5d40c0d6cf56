"""Session-level helpers: where jobs write, and the recommended session settings."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor sees them and a lost executor never takes output with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to the session's warehouse, which a cluster keeps on
        # shared storage, and register it so checkpoint() works too.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tessera/{job}/run-{uuid.uuid4().hex[:12]}"


#: Layout version of persistent state (keyed tables, stream checkpoints).  A
#: change to how such state is stored or aggregated bumps it, so old state is
#: never read with new code.
STATE_VERSION = 6


def file_states(spark: SparkSession, path: str) -> set[str]:
    """Name, size and time of every data file below ``path``, on whatever store it lies."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    states = set()
    if store.exists(root):
        files = store.listFiles(root, True)
        while files.hasNext():
            file = files.next()
            if file.getPath().getName()[0] not in "_.":
                states.add(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return states


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same on every run of ``job`` over the same or grown inputs.

    Keyed tables (upserts, streaming checkpoints) live here so that a rerun
    continues where the previous run stopped.  The folder lists the input files
    it has seen; once one of them has changed or gone, a new folder is begun.
    """
    ident = "|".join(os.path.abspath(p) if "://" not in p else p for p in inputs)
    digest = hashlib.sha1(ident.encode("utf-8")).hexdigest()[:16]
    root = f"{shared_dir(spark)}/tessera/state-v{STATE_VERSION}/{job}/{digest}"
    now = set().union(*(file_states(spark, p) for p in inputs))
    generation = 0
    while True:
        folder = f"{root}/{generation}"
        listed = f"{folder}/_seen_inputs/files"
        seen = {r[0] for r in spark.read.text(listed).collect()} if file_states(spark, listed) else set()
        if seen <= now:
            if now - seen:
                spark.createDataFrame([(f,) for f in sorted(now - seen)], "value string").coalesce(1).write.mode("append").text(listed)
            return folder
        generation += 1


def cut_lineage(df):
    """Reliably checkpoint ``df`` into the shared folder and return the checkpointed plan.

    Used for small intermediate results that several later steps read, so the
    expensive plan behind them runs once and a lost executor cannot force its
    recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
