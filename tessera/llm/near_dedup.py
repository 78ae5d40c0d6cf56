"""Near duplicates by Jaccard similarity of word shingles, found through SetSketch registers.

1. Every document becomes a sketch: ``REGISTERS`` minima of hashed shingles, kept as
   truncated, exponentially spaced levels.  Documents with equal shingle sets become one node.
2. Registers are cut into bands; nodes that agree on a band meet there.  Each node is paired
   with one pivot of the band, drawn anew for each band, so pairs grow with the nodes.  Where
   that leaves nodes unlike the pivot, they are compared among themselves; more than
   ``CROWD`` of them are first split by the bands that follow, each part with its own pivot.
   The first band goes ahead: a node very similar to its pivot there takes part in another
   band only where its registers differ from the pivot's, since the pivot meets all others
   for it.  So a large group of near duplicates is compared a few times and not in every band.
3. The registers of a pair give the most likely similarity, using both set sizes.  Pairs that
   are far too different are dropped; the others join nodes to clusters, which hold every link.
4. Within the clusters, full shingle sets decide.  A cluster of more than ``TOGETHER`` nodes is
   first compared with its most central node; what that leaves open is compared with all nodes
   of the cluster, block by block.

Two documents with a similarity of exactly 0.8 miss all bands with probability
``(1 - 0.8**4)**32``, about 5e-8; more similar ones do so less often.  If all bands where they
meet are split, they must agree on two bands, which fails with a probability of about 1e-6, and
on three if the parts are split again, about 1e-5.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import hand_over, in_slices
from tessera.session import run_dir

REGISTERS, BAND = 128, 4
#: Ratio of neighbouring register levels.
BASE = 1.001
#: Least percentage of shared shingles that links two documents.
PERCENT = 80
#: Pairs whose estimated similarity is below this are no reason to compare their neighbourhood.
RELATED = 0.5
#: A node this similar to a pivot has only near duplicates that are related to the pivot as well:
#: they differ by a fifth at most, and estimates by a tenth.
SETTLED = 0.8
#: Characters of the texts whose words a task looks up together.
READ_TOGETHER = 4_000_000
#: Bits of the filter that keeps most texts without near duplicates out of the last step.
FILTER_BITS = 1 << 23
#: Most nodes of a cluster whose texts a task compares with each other.
TOGETHER = 500
#: Most nodes of a band whose registers a task compares with each other.
CROWD = 2_000

_ODD = np.random.default_rng(7).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: of ``size`` words, or of all words if fewer."""
    for some in in_slices(texts, READ_TOGETHER):
        yield from _shingle_sets(some, size)


def _shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    folded = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words = pc.ascii_split_whitespace(folded)
    coded = words.flatten().dictionary_encode()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), "u8", len(coded.dictionary))
    every, ends = codes[coded.indices.to_numpy()], words.offsets.to_numpy()
    for start, end, empty in zip(ends[:-1], ends[1:], pc.equal(folded, "").to_pylist(), strict=True):
        if empty:
            yield every[:0]
            continue
        width = min(size, end - start)
        mixed = np.zeros(end - start - width + 1, dtype="u8")
        for k in range(width):
            mixed = (mixed ^ every[start + k : end - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed)


def sketch(shingles: np.ndarray) -> bytes:
    """Registers of a set: the level of the smallest exponential variate of each hash function."""
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        mixed = short[start : start + 1024, None] * _ODD
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x846CA68B)
        np.minimum(least, mixed.min(axis=0), out=least)
    variates = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(5000 - np.log(variates) / math.log(BASE), 0, 2**16 - 1).astype("<u2").tobytes()


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets with registers ``a`` and ``b``, row by row.

    Given the share u of the first set in both sizes and v = 1 - u, the first register is
    larger with probability u - vJ, smaller with v - uJ, and equal with J.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        rising = same / j - more * v / np.maximum(u - v * j, 1e-12) - less * u / np.maximum(v - u * j, 1e-12) > 0
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return (low + high) / 2


def linked(shared: int, size_a: int, size_b: int) -> bool:
    """Whether sets of these sizes with so many common shingles are near duplicates."""
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


def spanning_links(sets: list[np.ndarray], still_open: list[bool]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected by links with an open end.

    Sets that share enough must share one of their rarest shingles, so only those are looked up.
    """
    every, codes = np.unique(np.concatenate(sets), return_inverse=True)
    frequency, marked = np.bincount(codes), np.zeros(len(every), dtype=bool)
    sets = np.split(codes, np.cumsum([len(one) for one in sets])[:-1])
    rarest, holders = [], defaultdict(set)
    for i, one in enumerate(sets):
        most = len(one) - math.ceil(len(one) * PERCENT / 100) + 1
        rarest.append(one[np.lexsort((one, frequency[one]))][:most].tolist())
        for code in rarest[-1]:
            holders[code].add(i)
    waiting = set(range(len(sets)))
    while waiting:
        queue = [waiting.pop()]
        while queue:
            i = queue.pop()
            near = set().union(*(holders[code] for code in rarest[i])) & waiting
            marked[sets[i]] = True
            for j in near:
                if (still_open[i] or still_open[j]) and linked(int(marked[sets[j]].sum()), len(sets[i]), len(sets[j])):
                    waiting.remove(j)
                    queue.append(j)
                    yield i, j
            marked[sets[i]] = False


def _sketches(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("n_shingles long, set_key binary, registers binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = shingle_sets(texts, shingle_words)
        return pd.DataFrame(
            [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), sketch(s)) for s in sets],
            columns=["n_shingles", "set_key", "registers"],
        )

    return docs.select(F.col(doc_id).alias("doc_id"), sketched(F.col(text)).alias("s")).select("doc_id", "s.*")


def _similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    registers = [np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (a, b)]
    return pd.Series(likely_similarity(*registers, size_a.to_numpy(), size_b.to_numpy()))


def _band_key(registers: Column, band: int) -> Column:
    width = 2 * BAND
    return F.xxhash64(F.lit(band), F.substring(registers, 1 + width * band, width))


def _same_band(band: Column) -> Column:
    start, width = band * (2 * BAND) + 1, F.lit(2 * BAND)
    return F.substring("registers", start, width) == F.substring("pivot_registers", start, width)


def _compared(bands: DataFrame, ends: DataFrame) -> DataFrame:
    """Each node of a band and the band's pivot, once, with their likely similarity and all ``bands`` they meet in.

    ``alike`` lists the bands whose registers they have in common.
    """
    order = F.xxhash64("node", "key")
    pivots = bands.groupBy("key").agg(F.min(F.struct(order, "node"))["node"].alias("pivot"), F.count("*").alias("n"))
    pairs = bands.join(pivots.where("n > 1"), "key").where("node != pivot")
    # A band of two nodes is settled by their comparison, so only larger ones are remembered.
    pairs = pairs.groupBy("pivot", "node").agg(F.collect_list(F.when(F.col("n") > 2, F.struct("key", "band"))).alias("bands"))
    similarity = F.pandas_udf(_similarity, "double")
    return (
        pairs.join(ends, "node")
        .join(ends.toDF("pivot", "pivot_registers", "pivot_shingles"), "pivot")
        .withColumn("similarity", similarity("registers", "pivot_registers", "n_shingles", "pivot_shingles"))
        .withColumn("alike", F.filter(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), _same_band))
        .select("pivot", "node", "similarity", "bands", "alike")
    )


def pairs_apart(nodes: np.ndarray, registers: np.ndarray, sizes: np.ndarray, apart: np.ndarray) -> Iterator[pd.DataFrame]:
    """Pairs that connect the nodes of a band as all related pairs with a node ``apart`` from its pivot would."""
    left, part = np.ones(len(nodes), dtype=bool), np.arange(len(nodes))
    for i in np.flatnonzero(apart):
        if not left[i]:
            continue
        left[i] = False
        others = np.flatnonzero(left)
        # The share of equal registers is near the similarity; only where it is not small the estimate is worth its time.
        others = others[(registers[others] == registers[i]).mean(axis=1) >= RELATED - 0.2]
        if len(others):
            similarity = likely_similarity(registers[others], registers[[i]], sizes[others], sizes[i])
            left[others[similarity >= SETTLED]] = False
            others, similarity = others[similarity >= RELATED], similarity[similarity >= RELATED]
            # One pair for each part that is not connected with the node yet.
            parts, first = np.unique(part[others], return_index=True)
            first = first[parts != part[i]]
            part[np.isin(part, parts)] = part[i]
            yield pd.DataFrame({"pivot": nodes[i], "node": nodes[others[first]], "similarity": similarity[first]})


def _pairs_apart(group: pd.DataFrame) -> pd.DataFrame:
    registers = np.frombuffer(b"".join(group["registers"]), "<u2").reshape(-1, REGISTERS)
    found = pairs_apart(group["node"].to_numpy(), registers, group["n_shingles"].to_numpy(), group["apart"].to_numpy())
    return pd.concat([pd.DataFrame({"pivot": [], "node": [], "similarity": []}), *found])


def related_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (``pivot``, ``node``, ``similarity``) that connect all likely similar nodes that agree on a band."""
    spark = nodes.sparkSession
    base = run_dir(spark, "near_dedup_pairs")
    ends = nodes.select("node", "registers", "n_shingles")
    keys = [F.struct(_band_key(F.col("registers"), k).alias("key"), F.lit(k).alias("band")) for k in range(REGISTERS // BAND)]
    first = _pairs_in(nodes.select("node", F.inline(F.array(keys[0]))), ends, f"{base}/first")
    alike = spark.read.parquet(f"{base}/first/0/compared").where(F.col("similarity") >= SETTLED).select("node", "alike")
    bands = nodes.join(alike, "node", "left").select("node", "alike", F.inline(F.array(*keys[1:])))
    others = bands.where("alike is null or not array_contains(alike, band)").drop("alike")
    found = first + _pairs_in(others, ends, f"{base}/others")
    return functools.reduce(DataFrame.union, found).groupBy("pivot", "node").agg(F.max("similarity").alias("similarity"))


def _pairs_in(bands: DataFrame, ends: DataFrame, base: str) -> list[DataFrame]:
    """Related pairs of nodes that meet in ``bands`` (``node``, ``key``, ``band``), in parts."""
    spark, found = bands.sparkSession, []
    while True:
        path = f"{base}/{len(found)}"
        _compared(bands, ends).write.parquet(f"{path}/compared")
        compared = spark.read.parquet(f"{path}/compared")
        found.append(compared.where(F.col("similarity") >= RELATED).select("pivot", "node", "similarity"))

        apart = F.col("similarity") < RELATED
        unsettled = compared.where(F.col("similarity") < SETTLED).select("node", apart.alias("apart"), F.inline("bands"))
        crowds = unsettled.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("apart").alias("any_apart")).where("n > 1 and any_apart")
        unsettled.join(crowds.select("key", "n"), "key").join(ends, "node").write.parquet(f"{path}/unsettled")
        unsettled = spark.read.parquet(f"{path}/unsettled")
        few = unsettled.where(F.col("n") <= CROWD).groupBy("key")
        found.append(few.applyInPandas(_pairs_apart, "pivot long, node long, similarity double"))

        many = unsettled.where(F.col("n") > CROWD)
        if many.isEmpty():
            return found
        further = [
            F.when(F.col("band") < k, F.struct(F.xxhash64("key", _band_key(F.col("registers"), k)).alias("key"), F.lit(k).alias("band")))
            for k in range(1, REGISTERS // BAND)
        ]
        bands = many.select("node", F.explode(F.array_compact(F.array(*further))).alias("at")).select("node", "at.*")


def _links_within(members: DataFrame, shingle_words: int, *keys: str) -> DataFrame:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node", ignore_index=True)
        sets = list(shingle_sets(group["text"], shingle_words))
        found = spanning_links(sets, group["still_open"].tolist())
        nodes = group["node"].to_numpy()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return members.groupBy(*keys).applyInPandas(compare, "a long, b long")


def _each(count: Column) -> Column:
    """A row for each number from 0 to below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def confirmed_links(members: DataFrame, pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Links between full shingle sets that connect each cluster's nodes as all its links would.

    ``members``: ``cluster``, ``size``, ``node``, ``text``; ``pairs``: from :func:`related_pairs`.
    """
    small = members.where(F.col("size") <= TOGETHER).withColumn("still_open", F.lit(True))
    links = _links_within(small, shingle_words, "cluster")

    @F.pandas_udf("boolean")
    def link(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = zip(shingle_sets(a, shingle_words), shingle_sets(b, shingle_words), strict=True)
        return pd.Series([linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)) for x, y in sets])

    large = members.where(F.col("size") > TOGETHER)
    closeness = pairs.select(F.explode(F.array("pivot", "node")).alias("node"), "similarity").groupBy("node").agg(F.avg("similarity").alias("closeness"))
    centres = (
        large.select("cluster", "node")
        .join(closeness, "node")
        .groupBy("cluster")
        .agg(F.max(F.struct("closeness", "node"))["node"].alias("centre"))
    )
    texts = large.join(centres, F.col("node") == F.col("centre"), "left_semi").select("cluster", F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    path = run_dir(members.sparkSession, "near_dedup_large")
    large.join(texts, "cluster").withColumn("still_open", ~link("text", "centre_text")).drop("centre_text").write.parquet(path)
    large = members.sparkSession.read.parquet(path)
    links = links.union(large.where("not still_open").select("centre", "node"))

    # Each open node meets every block of its cluster, and every node each group of open nodes.
    waiting = large.where("still_open").groupBy("cluster").agg(F.count("*").alias("n_open"))
    place = F.xxhash64("node")
    side = F.lit(TOGETHER // 2)
    blocks, groups = F.ceil(F.col("size") / side), F.ceil(F.col("n_open") / side)
    large = large.join(waiting, "cluster")
    columns = ["cluster", "block", "part", "node", "text", "still_open"]
    rows = large.withColumn("block", F.pmod(place, blocks)).withColumn("part", _each(groups)).select(columns)
    queries = (
        large.where("still_open").withColumn("part", F.pmod(place, groups)).withColumn("block", _each(blocks)).select(columns)
    )
    return links.union(_links_within(rows.union(queries), shingle_words, "cluster", "block", "part"))


def _likely_in(nodes: DataFrame, column: Column) -> Column:
    """True for every value of ``nodes`` and few others; the filter's size is fixed."""
    slots = nodes.select(F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)).alias("slot"))
    words = slots.selectExpr("slot div 8 AS at", "shiftleft(1, cast(slot % 8 AS int)) AS bit")
    table = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()  # FILTER_BITS / 8 rows at most
    bits = np.zeros(FILTER_BITS // 8, dtype="u1")
    bits[table["at"]] = table["bits"]
    shared = nodes.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def likely(slots: pd.Series) -> pd.Series:
        return pd.Series((shared.value[slots // 8] >> (slots % 8).astype("u1") & 1).astype(bool))

    return likely(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the document's own id).  Words
    stand between white space, with A-Z lower-cased; a text with fewer words than a shingle is
    one shingle; a null or empty text has none and is linked with nothing.  Ids are integers;
    rows without one are linked with nothing and stay, and rows that repeat an id share its group.
    """
    spark = docs.sparkSession
    hand_over(spark)
    base = run_dir(spark, "near_dedup")
    _sketches(docs, doc_id, text, shingle_words).write.parquet(f"{base}/sketches")
    sketches = spark.read.parquet(f"{base}/sketches")

    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = filled.join(classes, "set_key").where("doc_id = node").dropDuplicates(["node"])
    related_pairs(nodes).write.parquet(f"{base}/pairs")
    pairs = spark.read.parquet(f"{base}/pairs")

    clusters = connected_components(pairs.select("pivot", "node"))
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.count("*").alias("size"))
    clusters = clusters.withColumnRenamed("component", "cluster").join(sizes, "cluster")
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text"))
    texts = texts.where(_likely_in(clusters, F.col("node")))
    texts.join(clusters, "node").write.parquet(f"{base}/members")
    links = confirmed_links(spark.read.parquet(f"{base}/members"), pairs, shingle_words)
    groups = connected_components(links)

    return (
        sketches.join(classes, "set_key", "left")
        .join(groups, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id"))
            .when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
            .alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    Rows that share an id all stay if one of them does, so no text is lost to another's group.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words).where("doc_id is not null")
    dropped = groups.groupBy(F.col("doc_id").alias(doc_id)).agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(dropped.select(doc_id), doc_id, "left_anti")
