"""Repair conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is empty, or one optional system turn followed by pairs of a
user turn and an assistant turn.  A repair edits turns: it keeps, relabels or deletes
each of them and inserts empty ones.  The cheapest repair is found by weighted CYK
parsing over spans of turns.

The repair grammar is in Chomsky normal form.  A nonterminal ``(p, q)`` derives a span
of turns that takes a conversation last spoken to by ``p`` to one last spoken to by
``q``.  Its binary rules are ``(p, r) -> (p, q) (q, r)``, its terminal rules the edits
of one turn, and insertions are closed over beforehand: every cell already holds what
can be inserted on either side.  A cell is the least ``(cost, audit)``, where the audit
lists the initials of the edits.  Any repair passes some speaker at every cut of a span,
so one cut gives the same cell as all cuts, and spans are combined bottom-up by
doubling their length.  Equal spans have equal cells, which are computed once.

Turns are put in order by a range partitioning, so a long conversation lies in many
tasks.  What one task gathers of a conversation is two characters a turn, as long as
the audit that the repair returns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

#: Who may speak after whom; "" is the beginning, and both "" and "a" may end a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPEAKERS = tuple(FOLLOWS)
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Turns whose codes are gathered together before a conversation's codes are joined.
BLOCK_BITS = 12
#: Characters that tell what becomes of one turn: up to three speakers inserted before it, then itself.
WIDTH = 4

Cell = tuple[int, str]
Cells = dict[tuple[str, str], Cell]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two adjoining spans together, by the binary rules."""
    found: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for r in SPEAKERS:
            if (q, r) in right:
                more = right[q, r]
                cell = (cost + more[0], audit + more[1])
                if (p, r) not in found or cell < found[p, r]:
                    found[p, r] = cell
    return found


def _closure() -> Cells:
    """Cells of the empty span: nothing, or the fewest inserted turns."""
    step: Cells = {(p, p): (0, "") for p in SPEAKERS}
    step |= {(p, q): (INSERT, "I") for p in SPEAKERS for q in FOLLOWS[p] if q != "s"}
    for _ in SPEAKERS:
        step = combine(step, step)
    return step


INSERTED = _closure()


def _edits(code: str) -> Cells:
    """Cells of one turn.  ``code``: the initial of its role and of its fault."""
    role, fault = code
    cells: Cells = {(p, p): (DELETE, "D") for p in SPEAKERS}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for p in SPEAKERS:
            for q in FOLLOWS[p]:
                if q == role:
                    cells[p, q] = (extra, "K")
                elif q != "s":
                    cells[p, q] = (extra + RELABEL, "R")
    return combine(combine(INSERTED, cells), INSERTED)


@lru_cache(maxsize=4_096)
def _short_span(codes: str) -> Cells:
    if len(codes) == 2:
        return _edits(codes)
    half = 2
    while half * 2 < len(codes):
        half *= 2
    return combine(_short_span(codes[:half]), _short_span(codes[half:]))


def parse(codes: str) -> Cell:
    """Cost and audit of the cheapest repair; of equal costs, the first audit in ASCII order."""
    spans = [_short_span(codes[i : i + 64]) for i in range(0, len(codes), 64)] or [INSERTED]
    while len(spans) > 1:
        spans = [combine(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][cell] for cell in (("", ""), ("", "a")) if cell in spans[0])


def speakers(audit: str) -> str:
    """What the edits make of each turn, ``WIDTH`` characters each, then what is inserted at the end."""
    spoken = len(audit) - audit.count("D")
    system = spoken % 2
    before, turns, place = "", [], 0
    for edit in audit:
        role = "s" if system and not place else "ua"[(place - system) % 2]
        if edit == "I":
            before += role
        else:
            turns.append(before.ljust(WIDTH - 1, "-") + {"K": "k", "D": "-"}.get(edit, role))
            before = ""
        place += edit != "D"
    return "".join(turns) + before


def _code(seen: Column) -> Column:
    """Initials of a turn's role (``?`` for roles that have no place) and first fault."""
    initial = F.substring("role", 1, 1)
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "b").when(seen, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)


def _repair(blocks: pd.Series) -> pd.DataFrame:
    """Repair conversations given as the codes of their blocks of turns."""
    rows = []
    for parts in blocks:
        codes = "".join(parts)
        cost, audit = parse(codes)
        roles = codes[::2]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        plan, slices, at = speakers(audit), [], 0
        for part in parts:
            slices.append(plan[at : at + len(part) // 2 * WIDTH])
            at += len(slices[-1])
        rows.append((cost, audit, slices, plan[at:], illegal))
    return pd.DataFrame(rows, columns=["cost", "audit", "slices", "tail", "illegal"])


class Repair(NamedTuple):
    """What :func:`repair_conversations` finds and makes."""

    #: One row per conversation: ``conv_id``, how many turns are ``blank``, ``duplicate`` and ``truncated``,
    #: ``illegal`` neighbours, ``gaps`` in the turn numbers, and the ``cost`` and ``audit`` of the edits.
    report: DataFrame
    #: The repaired turns: ``conv_id``, ``position`` (rising, with gaps), ``role`` and ``text``.
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repair:
    """Find and mend the faults of every conversation in ``turns``.

    A turn's first fault counts: blank (no visible character), duplicate (its role and
    text were there before), truncated (it does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns are deleted.  Turns are ordered by number, null first, then
    by role and text.  A null role or text counts as empty, a null id is a conversation
    of its own, other columns are ignored, and an empty table gives empty results.
    """
    spark = turns.sparkSession
    path = run_dir(spark, "turn_repair")
    order = ["conv_id", "turn", "role", "text"]
    (
        turns.select(
            F.col(conv_id).alias("conv_id"),
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("position", F.monotonically_increasing_id())
        .write.parquet(f"{path}/turns")
    )
    placed = spark.read.parquet(f"{path}/turns").withColumn("block", F.shiftright("position", BLOCK_BITS))

    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("position")
    coded = placed.select("conv_id", "turn", "position", "block", _code(F.row_number().over(same) > 1).alias("code"))
    blocks = coded.groupBy("conv_id", "block").agg(
        F.min("position").alias("first"),
        F.array_sort(F.collect_list(F.struct("position", "code"))).alias("codes"),
        *[F.count_if(F.col("code").endswith(f)).alias(name) for f, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
    )
    blocks = blocks.withColumn("codes", F.array_join(F.col("codes.code"), ""))
    parts = F.array_sort(F.collect_list(F.struct("block", "first", "codes")))
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    found = blocks.groupBy("conv_id").agg(parts.alias("parts"), *counts)
    repair = F.pandas_udf(_repair, "cost long, audit string, slices array<string>, tail string, illegal long")
    found = found.withColumn("found", repair(F.col("parts.codes")))
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    gaps = placed.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = found.select("conv_id", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    report = report.withColumnRenamed("conv_id", "id").join(gaps, F.col("id").eqNullSafe(F.col("conv_id"))).drop("id")
    return Repair(report, _repaired_turns(placed, found))


def _letters(text: Column) -> Column:
    """The characters of a text that is not empty, with their places."""
    return F.transform(F.sequence(F.lit(0), F.length(text) - 1), lambda i: F.struct(i.alias("i"), F.substring(text, i + 1, F.lit(1)).alias("to")))


def _repaired_turns(placed: DataFrame, found: DataFrame) -> DataFrame:
    """Carry out the edits: turns as they stay, between the inserted ones."""
    named = F.expr("map('u', 'user', 'a', 'assistant')")
    slices = found.select(F.col("conv_id").alias("id"), F.explode(F.arrays_zip("parts.first", "parts.block", "found.slices")).alias("s"))
    slices = slices.select("id", "s.first", F.col("s.block").alias("of"), "s.slices")
    edited = placed.join(slices, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("of")))
    edit = F.substring("slices", ((F.col("position") - F.col("first")) * WIDTH + 1).cast("int"), F.lit(WIDTH))
    edited = edited.withColumn("edit", F.explode(F.filter(_letters(edit), lambda e: e["to"] != "-")))
    own, to = F.col("edit.i") == WIDTH - 1, F.col("edit.to")
    kept = edited.select(
        "conv_id",
        (F.col("position") * 8 + F.col("edit.i")).alias("position"),
        F.when(own & (to == "k"), F.col("role")).otherwise(named[to]).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )
    ends = found.where("found.tail != ''").select(
        "conv_id", F.element_at("parts", -1).alias("part"), F.explode(_letters(F.col("found.tail"))).alias("edit")
    )
    end = F.col("part.first") + F.length("part.codes") / 2
    return kept.union(
        ends.select("conv_id", (end * 8 + F.col("edit.i") - WIDTH).cast("long"), named[F.col("edit.to")], F.lit(""))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, as ``conv_id`` and ``digest``.

    A digest has to see its text in order, so one task reads a conversation, row by row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, current, running, names = False, None, hashlib.sha256(), ["conv_id", "digest"]
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if begun and conv == current:
                    running.update(b"\n" + line.encode())
                    continue
                if begun:
                    done.append((current, running.hexdigest()))
                begun, current, running = True, conv, hashlib.sha256(line.encode())
            yield pa.record_batch([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names)
        if begun:
            yield pa.record_batch([pa.array([current], kind), pa.array([running.hexdigest()])], names)

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").drop("position")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
