"""Licence notices in texts, found through a positional index of licence words.

1. One pass over the texts keeps, for each, the positions of the words that licence notices use.
2. From these come the document frequencies of the licence words, over all texts.
3. Each text with a template's key phrase looks up all its licence words in the postings of the
   notice templates, but for the most common words of the language.
   A word at position p that a template has at position q speaks for that template at p - q,
   if the text has the key phrase at its place there; words that agree on the place add up,
   weighted by their inverse document frequency.
4. A template whose words agree well enough on one place counts.

Everything runs on Spark expressions; whole texts are never shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import fold_case
from tessera.session import run_dir

#: Phrases whose every place is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, words of the notice, and the phrase of it that must stand in the text word for word.
TEMPLATES = [
    ("agpl-3.0", "gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0-1.0", "creative commons zero v1 0 universal public domain dedication", "public domain"),
    ("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
#: Template words too common to look up.
COMMON = frozenset("a and any are by in is of or the this to under use with without".split())

#: Share of a template's weight that must agree on one place.
AGREEMENT = 0.8

_KEYS = sorted({key for _, _, key in TEMPLATES})
_VOCABULARY = sorted(
    {w for _, notice, _ in TEMPLATES for w in notice.split() if w not in COMMON} | {w for p in [*PHRASES, *_KEYS] for w in p.split()}
)


def _places(phrase: str) -> Column:
    """Start positions of ``phrase``: its words are neighbours in the text and so among the hits."""
    words = phrase.split()

    def begins(hit: Column, i: Column) -> Column:
        following = [F.get("hits", i + k) for k in range(1, len(words))]
        tests = [(h["word"] == w) & (h["at"] == hit["at"] + k) for k, (h, w) in enumerate(zip(following, words[1:], strict=True), 1)]
        return functools.reduce(lambda a, b: a & b, tests, hit["word"] == words[0])

    return F.transform(F.filter("hits", begins), lambda hit: hit["at"])


def _key_places(key: str) -> Column:
    """``key`` with each of its places."""
    return F.transform(_places(key), lambda at: F.struct(F.lit(key).alias("key"), at.alias("at")))


def licence_words(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``row``, ``doc_id``, ``n_words`` and ``hits``, the licence words with their positions."""
    words = F.array_remove(F.split(fold_case(F.col(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words.alias("words")).select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(_VOCABULARY), F.struct(i.alias("at"), w.alias("word")))),
            lambda hit: hit.isNotNull(),
        ).alias("hits"),
    )


def notices(texts: DataFrame) -> DataFrame:
    """Templates that stand in each ``row``: ``label`` and ``agreement``, from 0 to 1."""
    spark = texts.sparkSession
    rows = [(i, *t, f" {t[1]} ".split(f" {t[2]} ")[0].count(" ")) for i, t in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(rows, "template int, label string, notice string, key string, key_place int")
    postings = templates.select("template", "label", "key", "key_place", F.posexplode(F.split("notice", " ")).alias("place", "word"))
    postings = postings.where(~F.col("word").isin(*COMMON))

    words = texts.select("row", F.explode(F.array_distinct("hits.word")).alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("n"))
    total = texts.agg(F.count("*")).scalar()
    weights = frequency.select("word", F.log1p(total / F.col("n")).alias("weight"))  # a row for each licence word
    postings = postings.join(weights, "word", "left").fillna(1.0, "weight")
    whole = postings.groupBy("template").agg(F.sum("weight").alias("whole"))
    postings = F.broadcast(postings.join(whole, "template"))  # as many rows as the templates have words

    keys = F.flatten(F.array(*(_key_places(key) for key in _KEYS)))
    looked_up = (
        texts.where(F.size("hits") > 0)
        .select("row", "hits", keys.alias("keys"))
        .where(F.size("keys") > 0)
        .select("row", "keys", F.inline("hits"))
    )
    start = F.col("at") - F.col("place")
    return (
        looked_up.join(postings, "word")
        .where(F.exists("keys", lambda k: (k["key"] == F.col("key")) & (k["at"] == start + F.col("key_place"))))
        .groupBy("row", "label", "template", start.alias("start"))
        .agg((F.sum("weight") / F.first("whole")).alias("agreement"))
        .where(F.col("agreement") >= AGREEMENT)
        .groupBy("row", "label")
        .agg(F.least(F.max("agreement"), F.lit(1.0)).alias("agreement"))
    )


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices of every text, one row per input row.

    Returns ``doc_id``; ``n_words``; ``n_base``, the places of ``PHRASES``; ``first_word`` and
    ``last_word``, the smallest and largest word position where one starts, else null;
    ``base_labels`` and ``labels``, sorted and comma-joined, the latter with those of the
    matched templates; ``score``, the best agreement with a template, 0.5 for phrases alone,
    else 0.  Null and empty texts have no words.
    """
    path = run_dir(docs.sparkSession, "licences")
    licence_words(docs, doc_id, text).write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    found = notices(texts).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("agreement").alias("agreement"))

    places = F.flatten(F.array(*(_places(p) for p in PHRASES)))
    base = F.filter(F.array(*(F.when(F.size(_places(p)) > 0, F.lit(label)) for p, label in PHRASES.items())), lambda x: x.isNotNull())
    rows = texts.select("row", "doc_id", "n_words", places.alias("places"), base.alias("base")).join(found, "row", "left")
    more = F.coalesce("more", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
        F.coalesce("agreement", F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
