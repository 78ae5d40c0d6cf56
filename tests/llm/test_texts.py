"""HTML text, language-model scores, WARC archives, licences, token counts and packing."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import html_text, licenses, lm_score, packing, token_counts, warc
from tessera.llm.word_tokens import WordEncoder

#: Texts with signs and scripts that tokenizers treat in special ways.
ODD = ["", " ", "it's we'll DON'T x_y a1b22 ½ ²", "<|endoftext|> a", "a b\x1cc\x85d", "İstanbul Σας", "日本 😀 ok", "a  b ", "▁▁ ▁x", "aaaaaaaaaaaa !!!!!"]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<title>t</title><p>One <b>bold</b> word<p>Two<br>lines &amp; more", "One bold word\n\nTwo\nlines & more"),
        ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>d", "- a\n- b\n  3. c\n\nd"),
        ("<table><tr><th>k<th>value<tr><td>long<td>1</table>", "k     value\nlong  1"),
        ("a<div hidden>b</div><script>'</p>'</script><i style='display: none'>c</i>d", "ad"),
        ("<table><tr><form><td>a<td>b</form><tr><td>c</table>", "a  b\nc"),
        ("<table><form><tr><td>a<td>b<tr><td>c</form></table>", "a  b\nc"),
        ("<table><tbody><td>a<td>b</tr><td>c</table>", "a  b\nc"),
        ("<table><colgroup><col><tr><td>a</table>", "a"),
        ("<table><tbody>one <tr>two <b>three</b><td>a</table>b", "one two three\na\n\nb"),
        ("<td>a</td>b", "ab"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab    c\nd  e  f"),
        ("<table><tr><td rowspan=2>ab<td>c<tr><td>d<tr><td>e<td>f</table>", "ab  c\n    d\ne   f"),
        ("<table><tr><td><ul><li>a<li>b</ul><td><p>one<p>two</table>c", "- a\n- b\n\none\n\ntwo\n\nc"),
        ("<table><tr><td>a<br>b<td><p>c</p></table>", "a b  c"),
        ("<pre>a  b\n c</pre>", "a  b\n c"),
        ("</p></div>x < y <!-- open", "x < y"),
        ("", ""),
        (None, ""),
    ],
)
def test_visible_text(markup, text):
    assert html_text.visible_text(markup) == text


def test_deep_markup():
    assert html_text.visible_text("<div>" * 30_000 + "x").strip() == "x"
    assert html_text.visible_text("<table><tr><td>" * 500 + "x").strip() == "x"


def test_text_stays_in_proportion_to_tables():
    for markup in (
        "<table><tr><td>" + "x" * 60_000 + "<td>1" + "<tr><td>a<td>b" * 2000,
        "<table><tr>" + "<td rowspan=9999>xxx" * 500 + "<tr><td>x" * 2000,
        "<table>" + "<tr><td colspan=999999999 rowspan=999999999>y" * 1000,
    ):
        text = html_text.visible_text(markup)
        assert len(text) < 25 * len(markup) and "".join(text.split()).count("x") == markup.count("x")


def test_extract_text_of_an_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_extract_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, "<p>x")], "page_id long, html string")
    assert sorted(r["text"] for r in html_text.extract_text(pages).collect()) == ["", "", "x"]


def test_archives_return_what_was_written(spark, scratch_dir):
    noise = np.random.default_rng(1).integers(33, 127, 17 << 20, dtype="u1").tobytes().decode()
    rows = [(1, "http://a", "same"), (5, None, "same"), (3, "x\ny", "é"), (4, "u", None), (6, "u", ""), (7, "u", noise), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/warc", records_per_file=2)
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == len(rows)
    for i, _, body in rows:
        data = (body or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), warc.sha1_base32(data))
        assert found[i]["payload"] == (None if i in (1, 4) else data)
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {1: 5, 4: 6}


def test_damaged_records_are_found():
    record = warc.build_record(1, "u", b"payload", None, "2000-01-01T00:00:00Z")
    assert warc.read_record(record)[-1] == b"payload"
    for damaged in (record.replace(b"payload\r\n\r\n", b"pay1oad\r\n\r\n"), record[:-4]):
        with pytest.raises(ValueError, match="bad"):
            warc.read_record(damaged)
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_members(warc.gzip_member(record)[:-9]))


def test_licences(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "cc BY. CC-by; all rights reserved"),
        (3, "GNU General Public License, version 3"),
        (4, "apache helicopters need a license for version 2"),
        (5, None),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, hits string")
    found = {r["doc_id"]: r for r in licenses.scan_licences(docs).collect()}
    assert [found[i]["labels"] for i in range(1, 6)] == ["apache-2.0", "cc-by,reserved", "gpl,gpl-3.0", "", ""]
    assert [found[i]["n_base"] for i in range(1, 6)] == [0, 3, 1, 0, 0]
    assert (found[2]["first_word"], found[2]["last_word"], found[2]["n_words"]) == (0, 4, 7)
    assert found[5]["first_word"] is None and found[5]["score"] == 0 and found[1]["score"] == pytest.approx(1)


def test_version_of_related_licences(spark):
    rows = [
        (1, "GNU Affero General Public License, version 3"),
        (2, "GNU Lesser General Public License version 3"),
        (3, "GNU General Public License version 2"),
        (3, "GNU General Public License version 2"),
        (4, "The GNU General Public License. Public License version 3 of the GNU project."),
    ]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["labels"]) for r in found) == [(1, "agpl-3.0,gpl"), (2, "gpl,lgpl"), (3, "gpl,gpl-2.0"), (3, "gpl,gpl-2.0"), (4, "gpl")]
    assert licenses.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licence_notice_among_many_rarer_licence_words(spark):
    others = "gnu affero apache redistribution source binary forms modification permitted creative commons zero universal domain dedication lesser mozilla hereby granted charge"
    rows = [(0, "Released under the MIT license. " + " x ".join(others.split())), *((i, "license x mit x released") for i in range(1, 30))]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {0: "mit"} | dict.fromkeys(range(1, 30), "")


def test_token_counts_equal_the_tokenizer(spark, data_root, tokenizer_dir):
    vocabulary = token_counts.read_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    counter = token_counts.TokenCounter(vocabulary)
    for text in [*texts, *ODD]:
        assert counter.text(text) == len(tokenizer.encode(text).ids), text[:50]
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()} == {1: 0, 2: 2}


def test_uncovered_characters_count_as_bytes(spark, tokenizer_dir):
    vocabulary = token_counts.read_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")
    worst = min(score for _, score in vocabulary)
    pieces = [*vocabulary, *((f"<0x{b:02X}>", worst) for b in range(256))]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [*ODD, "ሰላም ዓለም", "a\n\n\nb", "xሰy\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()}
    assert found == {i: len(tokenizer.encode(text).ids) for i, text in enumerate(texts)}


def test_word_encoder_equals_the_tokenizer(spark, data_root, tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()] + ODD
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_packing_is_gapless_and_tight(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("rank", F.lit("x"))
    docs = docs.select("doc_id", "text", "rank").union(docs.limit(3).select("doc_id", F.lit(None), "rank"))
    placed = packing.pack(docs, capacity=1024).toPandas()
    assert set(placed["doc_id"]) == {r["doc_id"] for r in docs.select("doc_id").collect()}
    ordered = placed.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id")["length"]
    assert (filled.cumsum() - ordered["length"] == ordered["offset"]).all() and filled.sum().max() <= 1024
    assert filled.ngroups <= 1.02 * math.ceil(placed["length"].sum() / 1024) + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_scores_count_words_and_beat_the_base(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", F.lit(1).alias("block"))
    held = F.col("doc_id") % 7 == 2
    found = {r["doc_id"]: r for r in lm_score.score_texts(docs, held).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), 0] for r in docs.collect()}
    counts = Counter(t for i, some in tokens.items() if i % 7 != 2 for t in some)
    total = sum(counts.values())
    for i, some in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in some)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(some), sum(counts[t] > 0 for t in some), total)
    new = [r for i, r in found.items() if i % 7 == 2]
    assert sum(r["score"] for r in new) > 0.9 * sum(r["base_score"] for r in new)


def test_word_classes_follow_the_largest_count():
    for widest in (3, 31, 47, 200):
        classes = [lm_score.word_class(length, widest) for length in range(widest + 1)]
        assert classes == sorted(classes) and classes[0] == 0 < classes[1] and classes[-1] == min(widest, lm_score.CLASSES - 1)


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "a"), (5, "b " * 5000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") == 3).collect()}
    assert {i: r["n_tokens"] for i, r in found.items()} == {1: 1, 2: 1, 3: 1, None: 2, 5: 5001}
    assert all(-5000 < r["score"] < 0 for r in found.values())
    assert lm_score.score_texts(docs.limit(0), F.lit(False)).count() == 0
