"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

A pattern is a window of ``WINDOW`` consecutive words of a benchmark item; an item
with fewer words is one pattern.  The search looks at the last two words under the
window.  A shift table tells how far the window can move before any pattern could
end there, so most words are skipped; where the shift is zero, the bucket of that
word pair lists the patterns to compare word by word.

Benchmark items are searched for in blocks of ``block_words`` words, each broadcast
on its own; a Python worker holds the tables of all blocks.  Documents are scanned where
they are read and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import alnum_words, hand_over

WINDOW = 13

Piece = tuple[str, list[bytes]]


class WordSearch:
    """Search for patterns that all have ``length`` words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, item: str, words: list[bytes]) -> None:
        """Add every window of ``words`` as a pattern of ``item``."""
        for start in range(len(words) - self.length + 1):
            pattern = tuple(words[start : start + self.length])
            for end in range(self.block, self.length + 1):
                pair, left = pattern[end - self.block : end], self.length - end
                self.shift[pair] = min(left, self.shift.get(pair, self.farthest))
            self.buckets[pattern[-self.block :]].setdefault(pattern, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start position and items of every place where a pattern stands."""
        end = self.length
        while end <= len(words):
            pair = tuple(words[end - self.block : end])
            skip = self.shift.get(pair, self.farthest)
            if not skip:
                items = self.buckets[pair].get(tuple(words[end - self.length : end]))
                if items:
                    yield end - self.length, items
            end += skip or 1


def searches(pieces: list[Piece], window: int = WINDOW) -> list[WordSearch]:
    """One search for each pattern length among ``pieces``."""
    by_length: dict[int, WordSearch] = {}
    for item, words in pieces:
        length = min(window, len(words))
        by_length.setdefault(length, WordSearch(length)).add(item, words)
    return list(by_length.values())


def blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int, window: int) -> Iterator[list[Piece]]:
    """Benchmark words in lists of about ``block_words``; a longer item is cut with overlap."""
    block: list[Piece] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).distinct()
    for item, body in rows.toLocalIterator():
        words = alnum_words(body)
        for start in range(0, max(1, len(words) - window + 1) if words else 0, block_words):
            block.append((item or "", words[start : start + block_words + window - 1]))
            size += len(block[-1][1])
            if size >= block_words:
                yield block
                block, size = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, text: str, pieces: list[Piece], window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machines = searches(shared.value, window)
        for part in parts:
            rows = []
            for body in part:
                words, hits, items = alnum_words(body), set(), set()
                for machine in machines:
                    for start, found in machine.find(words):
                        hits.update(range(start, start + machine.length))
                        items |= found
                rows.append((len(words), sorted(hits), sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan(F.col(text))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = 200_000,
    into: str = "overlap",
) -> DataFrame:
    """Add the struct column ``into`` to every row of ``docs``.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a pattern;
    ``items``, the sorted ids of the items that occur, as strings; ``contaminated``,
    whether at least a twentieth of the words are hit.  Null and empty texts have no
    words; an item without words never occurs, and one without an id has the id "".
    """
    hand_over(docs.sparkSession)
    found = [_matches(docs, text, block, window) for block in blocks(benchmark, item_id, item_text, block_words, window)]
    found = found or [_matches(docs, text, [], window)]
    scans = docs.withColumn(into, F.array(*found))
    every = F.col(into)
    n_words, n_hit = every[0]["n_words"], F.size(F.array_distinct(F.flatten(every["hits"]))).cast("long")
    return scans.withColumn(
        into,
        F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(every["items"]))).alias("items"),
            ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold benchmark passages."""
    flag = "__overlap"
    return benchmark_overlap(docs, benchmark, text, into=flag).where(~F.col(f"{flag}.contaminated")).drop(flag)
