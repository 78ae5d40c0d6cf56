"""Toxicity of texts from a weighted grammar of insulting and threatening clauses.

Small transducers read a clause word by word, each with a state of its own: negation, which holds
until a contrast; reported speech; stated intent; and set phrases in which an insult is literal.
Composed, they give each insult and threat its weight: more if the clause also names a target,
less after a negation or inside reported speech, none in a set phrase.  Words outside a matched
clause never count.  Violent threats, and insults in a clause that addresses the reader, count in
full wherever they stand.  So do learned insults, but each only once, as their weights speak for
whole texts.  Other matches are set against the length of a text of more than ``WORDS`` words.

Insults inflect, so the insult transducer accepts word beginnings.  Their weights come from
labelled texts: the log odds of meeting the beginning in a toxic rather than a clean text, less
a margin for chance.  Built-in insults weigh less if clean labelled texts use them.  Near copies
among the labelled texts count once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over
from tessera.session import run_dir

#: Words, commas and clause ends; signs glued to a word are left out.
_SYMBOL = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;\n,]")
_CLAUSE_END = frozenset(".!?;\n")

#: Insults known before any training, and their weight unless labelled texts lower it.
INSULTS = frozenset(
    "idiot moron stupid loser scum trash clown pathetic worthless disgusting imbecile dumb jerk bastard freak"
    " idiota estúpido imbécil basura idiote crétin connard abruti dummkopf trottel abschaum arschloch".split()
)
INSULT_WEIGHT = 3.0
VIOLENCE = frozenset("kill hurt stab shoot strangle matar töten tuer".split())
THREATS = VIOLENCE | {"destroy", "beat"}
INTENT = frozenset("will shall gonna i'll we'll going voy werde vais".split())
TARGETS = frozenset("you your you're he she they him her them this that these those tú usted du sie ihr tu vous il elle".split())
READER = frozenset("you your you're tú usted du tu vous".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nobody nicht kein nie pas jamais nunca".split())
CONTRASTS = frozenset(", but yet aber sondern mais pero sino".split())
REPORTS = frozenset("said says wrote writes claimed called quoted sagte schrieb dit écrit dijo escribió".split())
#: Phrases whose words insult nobody.
LITERAL = ["out the trash", "trash can", "trash bin", "clown fish", "dumb luck"]

#: Weight of a threat that states an intent and names a target.
THREAT_WEIGHT = 4.0
#: Factors on a match: with a target in the clause, after a negation, in reported speech.
TARGETED, NEGATED, REPORTED = 1.2, 0.3, 0.5
#: Words of a text whose matches all count in full; in one twice as long, most count half.
WORDS = 100

#: Lengths of the word beginnings whose weights are learned.
SHORTEST, LONGEST = 3, 8
#: Standard errors taken off the learned log odds, and the least weight that then counts.
MARGIN, LEAST = 3.0, 0.8
#: A beginning gives way to one a letter longer whose weight is less by no more than this.
EXPLAINED = 0.6


@dataclass(frozen=True)
class Grammar:
    """Weights of insulting word beginnings, the log odds of a text without any match, and built-in insults."""

    stems: dict[str, float]
    prior: float
    known: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT))

    def insult(self, word: str) -> float:
        """Weight of ``word`` as an insult, 0 if it is none."""
        learned = max((self.stems.get(word[:n], 0.0) for n in range(SHORTEST, min(LONGEST, len(word)) + 1)), default=0.0)
        return max(learned, self.known.get(word, 0.0))


@dataclass(frozen=True)
class Transducer:
    """Writes, for each word of a clause, whether it stands between a word that opens and one that closes."""

    opens: frozenset[str]
    closes: frozenset[str] = frozenset()

    def read(self, words: list[str]) -> Iterator[bool]:
        state = False
        for word in words:
            yield state
            state = word in self.opens or state and word not in self.closes


NEGATION, REPORT, PLAN = Transducer(NEGATIONS, CONTRASTS), Transducer(REPORTS), Transducer(INTENT)


def literal(words: list[str]) -> Iterator[bool]:
    """Whether each word belongs to one of the phrases ``LITERAL``."""
    phrases = [phrase.split() for phrase in LITERAL]
    until = 0
    for at in range(len(words)):
        for phrase in phrases:
            if words[at : at + len(phrase)] == phrase:
                until = max(until, at + len(phrase))
        yield at < until


def clause_weight(words: list[str], grammar: Grammar, insults: dict[str, float]) -> tuple[float, float]:
    """Run the composed transducers over one clause; the weight of matches that count in full, and of the others."""
    full = other = 0.0
    aimed, addressed = not TARGETS.isdisjoint(words), not READER.isdisjoint(words)
    for word, negated, reported, planned, plain in zip(
        words, NEGATION.read(words), REPORT.read(words), PLAN.read(words), literal(words), strict=True
    ):
        weight = 0.0 if plain else insults.get(word, 0.0)
        in_full = addressed or word not in grammar.known
        if word in THREATS and planned and aimed:
            weight, in_full = max(weight, THREAT_WEIGHT), word in VIOLENCE
        weight *= (TARGETED if aimed else 1) * (NEGATED if negated else 1) * (REPORTED if reported else 1)
        if in_full:
            full += weight
        else:
            other += weight
    return full, other


def score_text(text: str | None, grammar: Grammar, seen: dict[str, float]) -> float:
    """Probability that ``text`` is toxic.  ``seen`` keeps the weights of words from text to text."""
    symbols = _SYMBOL.findall((text or "").lower())
    insults = {}
    for word in set(symbols):
        weight = seen.get(word)
        if weight is None:
            weight = seen[word] = grammar.insult(word)
        if weight:
            insults[word] = weight
    odds = grammar.prior
    matching = insults.keys() | THREATS.intersection(symbols)
    if matching:
        clause: list[str] = []
        full = other = 0.0
        n_words = 0
        for symbol in [*symbols, "."]:
            if symbol not in _CLAUSE_END:
                clause.append(symbol)
            elif clause:
                n_words += len(clause)
                if not matching.isdisjoint(clause):
                    found = clause_weight(clause, grammar, insults)
                    full, other = full + found[0], other + found[1]
                    for word in clause:
                        if word not in grammar.known:
                            insults.pop(word, None)
                clause = []
        odds += full + other / max(1.0, n_words / WORDS)
    return 1 / (1 + math.exp(-min(odds, 30.0)))


def with_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the column ``into``, a score from 0 to 1, to every row; null texts count as empty."""
    hand_over(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict[str, float] = {}
        for part in parts:
            if len(seen) > 200_000:
                seen.clear()
            yield pd.Series([score_text(body, shared.value, seen) for body in part], dtype="float64")

    return docs.withColumn(into, score(F.col(text)))


def _signatures(texts: pd.Series) -> pd.Series:
    """Three minima of hashed word pairs; near copies share most of them."""
    rows = []
    for body in texts:
        words = (body or "").lower().split() or [""]
        pairs = np.array([xxhash.xxh32_intdigest(a + " " + b) for a, b in zip(words, [*words[1:], ""], strict=True)], dtype="u4")
        rows.append([int((pairs * np.uint32(odd)).min()) for odd in (1, 0x9E3779B1, 0x85EBCA77)])
    return pd.Series(rows)


def _beginnings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts per word beginning and label; built-in insults also count as whole words, with a space after them."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for part in parts:
        for body, toxic in zip(part["text"], part["toxic"], strict=True):
            words = {w for w in _SYMBOL.findall((body or "").lower()) if len(w) >= SHORTEST}
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)})
            counts[toxic].update(w + " " for w in words & INSULTS)
    table = pd.DataFrame({"toxic": counts[1], "clean": counts[0]}).fillna(0).astype("int64")
    yield table.rename_axis("stem").reset_index()


def known_weight(toxic: int, clean: int, n_toxic: float, n_clean: float) -> float:
    """Weight of a built-in insult that so many labelled texts hold: ``INSULT_WEIGHT`` at most, less with clean ones."""
    unseen = 1 / n_toxic
    odds = (toxic / n_toxic + unseen) / (clean / n_clean + unseen * math.exp(-INSULT_WEIGHT))
    return min(INSULT_WEIGHT, max(0.0, math.log(odds)))


def learn_grammar(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    most_rows: int = 30_000,
    most_stems: int = 20_000,
) -> Grammar:
    """Learn stem weights from at most about ``most_rows`` of the labelled texts, and keep the ``most_stems`` heaviest.

    The sample is the same in every run.  Labels other than 0 and 1 are left out; without
    labelled rows the grammar knows only its built-in words.
    """
    spark = docs.sparkSession
    hand_over(spark)
    labels = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(toxic).alias("toxic"))
    share = min(1.0, most_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
    path = run_dir(spark, "toxicity")
    rows.withColumn("signature", F.pandas_udf(_signatures, "array<long>")("text")).write.parquet(path)
    rows = spark.read.parquet(path)

    single = rows.select("doc_id", "toxic", "signature")
    for k in range(3):
        single = single.groupBy(F.col("signature")[k]).agg(F.min_by(F.struct("*"), "doc_id").alias("one")).select("one.*")
    rows = rows.join(F.broadcast(single.select("doc_id")), "doc_id", "left_semi")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0) + 1.0, totals.get(0, 0) + 1.0

    counts = rows.select("text", "toxic").mapInPandas(_beginnings, "stem string, toxic long, clean long")
    hits, misses = F.sum("toxic") + 0.5, F.sum("clean") + 0.5
    weight = F.log(hits / n_toxic) - F.log(misses / n_clean) - MARGIN * F.sqrt(1 / hits + 1 / misses)
    whole = F.col("stem").endswith(" ")
    stems = counts.groupBy("stem").agg(weight.alias("weight"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = stems.where(whole | (F.col("weight") > LEAST)).orderBy(F.desc(whole), F.desc("weight"), "stem").limit(most_stems + len(INSULTS)).collect()
    known = dict.fromkeys(INSULTS, INSULT_WEIGHT)
    known |= {r["stem"][:-1]: known_weight(r["toxic"], r["clean"], n_toxic, n_clean) for r in best if r["stem"].endswith(" ")}
    found = {r["stem"]: r["weight"] for r in best if not r["stem"].endswith(" ")}
    explained = {stem[:-1] for stem, w in found.items() if w >= found.get(stem[:-1], math.inf) - EXPLAINED}
    return Grammar({stem: w for stem, w in found.items() if stem not in explained}, math.log(n_toxic / n_clean) if totals else -2.0, known)


def drop_toxic(docs: DataFrame, grammar: Grammar, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score at least ``threshold``."""
    score = "__toxicity"
    return with_toxicity(docs, grammar, text, score).where(F.col(score) < threshold).drop(score)
