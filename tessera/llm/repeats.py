"""Remove passages that occur elsewhere in a corpus, word by word.

A window is ``window`` consecutive words of one text.  Every word goes that is covered
by a window whose words also stand somewhere else, in another text or the same one.

Suffix automata of reference texts find these windows.  An automaton accepts every
passage of its reference, so reading a text through it tells at each word how much of
what was just read the reference holds.  The references are the first occurrences of
repeated passages, in shards of bounded size, and each shard's automaton meets only the
texts that can match it, so that work grows with the corpus and not with its square:

* Each window is represented by the least hash among its ``gram``-word sequences, which
  equal windows share.  Neighbouring windows mostly share one, about a twelfth of the words.
* Where a representative occurs more than once, its first occurrence is the reference
  for all others.  Texts send it just the words around such places.
* Windows that the reference lacks go through once more, each represented by all its words.

Hashes only bring texts together; the automata compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over
from tessera.session import run_dir

WINDOW = 35
GRAM = 12

#: Words of one text whose passages make up one reference shard.
SHARD_BITS = 13
#: Characters read through one copy of a shard's automaton before another task takes over.
READ_TOGETHER = 32_000_000

PASSAGES = "home long, shard long, reference boolean, uid long, start long, windows long, words string"


class SuffixAutomaton:
    """All passages of a list of words, with the place where each first ends."""

    def __init__(self, words: Iterable) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.first_end = [-1], [0], [-1]
        last = 0
        for end, word in enumerate(words):
            last = self._extend(last, word, end)

    def _state(self, following: dict, link: int, length: int, first_end: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first_end.append(first_end)
        return len(self.next) - 1

    def _extend(self, last: int, word, end: int) -> int:
        new = self._state({}, 0, self.length[last] + 1, end)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            if self.length[old] > self.length[at] + 1:
                split = self._state(dict(self.next[old]), self.link[old], self.length[at] + 1, self.first_end[old])
                self.link[old] = split
                while at >= 0 and self.next[at].get(word) == old:
                    self.next[at][word] = split
                    at = self.link[at]
                old = split
            self.link[new] = old
        return new

    def read(self, words: Iterable, window: int) -> Iterator[tuple[int, int]]:
        """Where ``window`` words end that the automaton holds, in ``words`` and first in its own."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for end, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = window
                yield end, self.first_end[state]


def representatives(words: list[bytes], window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one representative: its hash, and where the first and last window start."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(grams)]
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    least = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1)
    least += np.arange(len(least))
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], len(least)) - 1
    return grams[least[first]].view(np.int64), first, last


def _runs(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Representatives of all windows in ``pieces`` (``uid``, ``start``, ``words``)."""
    names = ["hash", "uid", "start", "first", "last"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
            for uid, start, words in zip(batch["uid"].to_pylist(), batch["start"].to_pylist(), batch["words"].to_pylist()):
                code, first, last = representatives(words.encode().split(), window, gram)
                for column, values in zip(found, (code, np.full_like(code, uid), np.full_like(code, start), first + start, last + start)):
                    column.append(values)
            yield pa.record_batch([pa.array(np.concatenate(column)) for column in found], names)

    return pieces.select("uid", "start", "words").mapInArrow(scan, ", ".join(f"{name} long" for name in names))


def _passages(pieces: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Cut out what each piece has to compare, with the reference that it belongs to (:data:`PASSAGES`)."""
    hits = hits.groupBy("uid", "start").agg(F.array_sort(F.collect_list(F.struct("first", "last", "home", "home_first"))).alias("runs"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for uid, start, text, runs in zip(part["uid"], part["start"], part["words"], part["runs"]):
                words, open_key = text.encode().split(), None
                for run in runs:
                    first, home, home_first = run["first"], run["home"], run["home_first"]
                    key = (home, home_first >> SHARD_BITS, home == uid and home_first == first)
                    if key != open_key or rows[-1][4] + rows[-1][5] != first:
                        rows.append([*key, uid, first, 0])
                        open_key = key
                    rows[-1][5] = run["last"] + 1 - rows[-1][4]
                for row in rows:
                    if len(row) == 6:
                        at = row[4] - start
                        row.append(b" ".join(words[at : at + row[5] + window - 1]).decode())
            yield pd.DataFrame(rows, columns=["home", "shard", "reference", "uid", "start", "windows", "words"])

    return pieces.join(hits, ["uid", "start"]).select("uid", "start", "words", "runs").mapInPandas(cut, PASSAGES)


def _stretches(numbers: Iterable[int]) -> Iterator[tuple[int, int]]:
    """First and last of each stretch of consecutive numbers."""
    for _, stretch in groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]):
        members = [number for _, number in stretch]
        yield members[0], members[-1]


class _Shard:
    """Reference passages, and which of their windows were seen elsewhere."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.words: list = []
        self.places: list[tuple[int, int]] = []
        self.seen: set[int] = set()
        self.automaton: SuffixAutomaton | None = None

    def add(self, uid: int, start: int, words: list[bytes]) -> None:
        self.words += [*words, len(self.words)]  # a number ends the passage, as it equals no word
        self.places += [(uid, start + i) for i in range(len(words) + 1)]

    def close(self) -> None:
        """Build the automaton, and read the reference itself through it."""
        self.automaton = SuffixAutomaton(self.words)
        for end, first_end in self.automaton.read(self.words, self.window):
            if end != first_end:
                self.seen |= {end, first_end}

    def read(self, words: list[bytes]) -> set[int]:
        """Which windows of ``words`` the reference holds."""
        if self.automaton is None:
            self.close()
        found = set()
        for end, first_end in self.automaton.read(words, self.window):
            self.seen.add(first_end)
            found.add(end - self.window + 1)
        return found

    def repeated(self) -> Iterator[tuple[int, int, int, None]]:
        """The windows of the reference that occur elsewhere."""
        if self.automaton is None:
            self.close()
        for uid, ends in groupby(sorted(self.places[end] for end in self.seen), lambda place: place[0]):
            for first, last in _stretches(end for _, end in ends):
                yield uid, first - self.window + 1, last + 1, None


def _compare(passages: DataFrame, window: int) -> DataFrame:
    """Read passages through the automaton of their shard.

    Returns the word ranges ``start`` to ``end`` of each ``uid`` that are repeated, and, with
    their ``words``, those whose windows the reference lacks.
    """
    of = ["home", "shard"]
    busy = passages.groupBy(*of).agg(F.sum(F.length("words")).alias("n")).where(F.col("n") > READ_TOGETHER)
    busy = busy.select(*of, (F.floor(F.col("n") / READ_TOGETHER) + 1).alias("copies"))
    passages = passages.join(busy, of, "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    one = F.array(F.pmod(F.xxhash64("uid", "start"), "copies"))
    copies = F.when(F.col("reference"), F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).otherwise(one)
    key = [*of, "copy"]
    dealt = passages.withColumn("copy", F.explode(copies)).repartition(*key)
    dealt = dealt.sortWithinPartitions(*key, F.desc("reference"), "uid", "start").drop("copies")

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, shard, names = None, _Shard(window), ["uid", "start", "end", "words"]
        for part in parts:
            rows: list[tuple] = []
            columns = (part[c] for c in [*key, "reference", "uid", "start", "windows", "words"])
            for *here, reference, uid, start, windows, text in zip(*columns):
                words = text.encode().split()
                if here != at:
                    rows += shard.repeated()
                    at, shard = here, _Shard(window)
                if reference:
                    shard.add(uid, start, words)
                    continue
                found = shard.read(words)
                rows += [(uid, start + first, start + last + window, None) for first, last in _stretches(found)]
                for first, last in _stretches(set(range(windows)) - found):
                    rest = b" ".join(words[first : last + window]).decode()
                    rows.append((uid, start + first, start + last + window, rest))
            yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(list(shard.repeated()), columns=names)

    return dealt.mapInPandas(read, "uid long, start long, end long, words string")


def _repeated(pieces: DataFrame, path: str, window: int, gram: int) -> DataFrame:
    """Compare all windows in ``pieces`` with the first occurrence of their representative."""
    spark = pieces.sparkSession
    _runs(pieces, window, gram).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    homes = runs.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("uid", "first")).alias("home")).where("n > 1")
    homes = homes.select("hash", F.col("home.uid").alias("home"), F.col("home.first").alias("home_first"))
    _passages(pieces, runs.join(homes, "hash"), window).write.parquet(f"{path}/passages")
    _compare(spark.read.parquet(f"{path}/passages"), window).write.parquet(f"{path}/compared")
    return spark.read.parquet(f"{path}/compared")


def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Texts without the words in ``ranges``, and how many words they had and lost."""
    rows = []
    for text, gone in zip(texts, ranges):
        words = (text or "").encode().split()
        stays = np.ones(len(words), bool)
        for r in gone if gone is not None else ():
            stays[r["start"] : r["end"]] = False
        kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, gram: int = GRAM, into: str = "unique") -> DataFrame:
    """Add the struct column ``into`` to every row of ``docs``.

    Its fields: ``n_words``; ``n_removed``, the words in passages of at least ``window``
    words that occur elsewhere; ``text``, the other words, with one space between them.
    Words stand between ASCII white space and are compared as they are.  A null text has
    no words, texts shorter than ``window`` lose none, repeated rows lose all that is in a
    window, and an empty table stays empty.
    """
    spark = docs.sparkSession
    hand_over(spark)
    path = run_dir(spark, "repeats")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("uid"))
    numbered.write.option("compression", "zstd").parquet(f"{path}/docs")
    numbered = spark.read.parquet(f"{path}/docs")

    words = F.coalesce(F.col("row").getField(text), F.lit(""))
    whole = numbered.select("uid", F.lit(0).cast("long").alias("start"), words.alias("words"))
    first = _repeated(whole, f"{path}/1", window, gram)
    second = _repeated(first.where("words is not null").select("uid", "start", "words"), f"{path}/2", window, window)
    ranges = first.where("words is null").union(second.where("words is null"))
    ranges = ranges.groupBy("uid").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    without = F.pandas_udf(_without, "n_words long, n_removed long, text string")
    return numbered.join(ranges, "uid", "left").select("row.*", without(F.col("row").getField(text), F.col("ranges")).alias(into))
