"""Merkle manifest of a table: one hash that vouches for every row, and a proof for each.

Every row is a leaf.  Rows of one group (say, a language) lie in order, and every eight
neighbours hash to their parent until one node is left, the group's subroot.  The
subroots, in order, hash to the root in the same way.  A digest is 64 hexadecimal
characters, and a parent hashes the text of its children.

An aligned block of 512 nodes keeps each of its levels as one string, all digests in a
row.  Fixed-width substrings of a level give the parents, and what stands to the left
and right of a node among its neighbours is its segment of the proof.  The blocks' own
tops are the nodes of the next, 512 times smaller round, so no task ever holds more
than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

WIDTH = 64
ARITY_BITS = 3
LEVELS = 3
BLOCK_BITS = ARITY_BITS * LEVELS


def leaf(*fields: str | Column) -> Column:
    """Digest of a row: each field as its number of UTF-8 bytes, a colon and its text; a null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(node: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    node = F.col(node) if isinstance(node, str) else node
    return F.aggregate(proof, node, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def _parents(level: Column) -> Column:
    """The level above: the digest of every eight nodes."""
    run = WIDTH << ARITY_BITS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def _beside(level: Column, place: Column) -> Column:
    """What stands left and right of a node among the children of its parent."""
    first = F.shiftleft(F.shiftright(place, ARITY_BITS), ARITY_BITS)
    after = first + (1 << ARITY_BITS) - place - 1
    return F.struct(
        F.substring(level, first * WIDTH + 1, (place - first) * WIDTH).cast("string").alias("left"),
        F.substring(level, (place + 1) * WIDTH + 1, after * WIDTH).cast("string").alias("right"),
    )


def _ranked(nodes: DataFrame, path: str) -> DataFrame:
    """Number the nodes of every tree by ``place`` and ``node`` without gathering a tree in one task."""
    order = ["tree", "place", "node"]
    # Leaves are written first, so that sorting them does not hash the rows again.
    nodes.write.parquet(f"{path}/nodes")
    nodes = nodes.sparkSession.read.parquet(f"{path}/nodes").repartitionByRange(*order).sortWithinPartitions(*order)
    nodes.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/sorted")
    placed = nodes.sparkSession.read.parquet(f"{path}/sorted").withColumn("part", F.shiftright("at", 33))

    # One row for each tree in each partition.
    runs = placed.groupBy(F.col("tree").alias("of"), F.col("part").alias("in")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    before = tree.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("size", F.sum("n").over(tree))
    here = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return placed.join(runs, here).select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "size", "node", "row")


def _prove(nodes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Hash every tree to its root.

    ``nodes``: ``tree``, ``rank``, the tree's ``size``, ``node``, and ``row``, which is passed on.
    Returns the nodes with ``tree``, ``root`` and ``proof``, and the trees with their ``root``.
    """
    rows = F.array_sort(F.collect_list(F.struct("rank", "node", "row")))
    blocks = nodes.groupBy("tree", "size", F.shiftright("rank", BLOCK_BITS).alias("block")).agg(rows.alias("rows"))
    # As bytes, since finding a place in a string means counting its characters.
    blocks = blocks.withColumn("level0", F.array_join("rows.node", "").cast("binary"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        goes_on = (F.length(level) > WIDTH) | (F.col("size") > 1 << BLOCK_BITS)
        blocks = blocks.withColumn(f"level{k + 1}", F.when(goes_on, _parents(level)))
    top = F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)]).cast("string")
    blocks.withColumn("top", top).write.parquet(f"{path}/blocks")
    blocks = nodes.sparkSession.read.parquet(f"{path}/blocks")

    size = F.ceil(F.col("size") / (1 << BLOCK_BITS))
    tops = blocks.select("tree", F.col("block").alias("rank"), size.alias("size"), F.col("top").alias("node"), F.struct("block").alias("row"))
    if (tops.agg(F.max("size")).first()[0] or 1) > 1:
        above, roots = _prove(tops, f"{path}/above")
        above = above.select(F.col("tree").alias("of"), F.col("row.block").alias("at"), "root", F.col("proof").alias("above"))
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    else:
        roots = tops.select("tree", F.col("node").alias("root"))
        blocks = blocks.withColumns({"root": F.col("top"), "above": F.expr("cast(array() as array<struct<left: string, right: string>>)")})

    def proved(leaf: Column, i: Column) -> Column:
        levels = [F.col(f"level{k}") for k in range(LEVELS + 1)]
        beside = [F.when(levels[k + 1].isNotNull(), _beside(levels[k], F.shiftright(i, ARITY_BITS * k))) for k in range(LEVELS)]
        return F.struct(leaf["node"].alias("node"), leaf["row"].alias("row"), F.array_compact(F.array(*beside)).alias("proof"))

    leaves = blocks.select("tree", "root", "above", F.explode(F.transform("rows", proved)).alias("leaf"))
    return leaves.select("tree", "leaf.node", "leaf.row", "root", F.concat("leaf.proof", "above").alias("proof")), roots


def manifest(
    docs: DataFrame, fields: Sequence[str], doc_id: str = "doc_id", group: str = "lang", carry: Sequence[str] = ()
) -> DataFrame:
    """Hash the table ``docs`` and prove every row of it.

    Returns ``doc_id``, ``leaf`` (of ``fields``), ``subroot``, ``root``, ``proof`` (for each
    level, the digests ``left`` and ``right`` of the node) and the columns in ``carry``.
    Rows of a group are in order of ``doc_id``, null first, then of their digests, so
    repeated ids and rows do no harm.  A null group is the first of the groups, a lone
    row is its own subroot, and an empty table gives an empty manifest.
    """
    path = run_dir(docs.sparkSession, "merkle")
    row = F.struct(F.col(doc_id).alias("doc_id"), *carry)
    leaves = docs.select(F.col(group).alias("tree"), F.col(doc_id).alias("place"), leaf(*fields).alias("node"), row.alias("row"))
    proved, subroots = _prove(_ranked(leaves, f"{path}/rows"), f"{path}/rows")

    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("node"), F.struct("tree").alias("row"))
    joined, _ = _prove(_ranked(groups, f"{path}/groups"), f"{path}/groups")
    joined = joined.select(F.col("row.tree").alias("of"), F.col("root").alias("all"), F.col("proof").alias("above"))
    return proved.join(joined, F.col("tree").eqNullSafe(F.col("of"))).select(
        "row.doc_id",
        F.col("node").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("all").alias("root"),
        F.concat("proof", "above").alias("proof"),
        *[f"row.{c}" for c in carry],
    )
