"""Column expressions on small hand-made rows, odd cases included."""

from __future__ import annotations

import math
import urllib.parse
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import (
    accounting_amount,
    epoch_to_utc_ntz,
    is_half_step,
    norm_name,
    parse_ntz_any,
    percent_decode,
    release_year,
    round_half_even,
    seeded_u32,
    split_part,
    strip_space,
    tag_set,
    tokens,
)
from tessera.functions.hashing import keyed_digest
from tessera.functions.text import mask_start, pad_start, slice_text


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_space_removes_tabs_newlines_and_unicode_spaces(spark):
    got = one(spark, [(" a b \t\n",), (" x　",), (None,)], "s string", strip_space("s"))
    assert got == ["a b", "x", None]


def test_release_year_only_a_final_four_digit_year(spark):
    titles = ["Heat (1995) ", "No Year", "Range (1990-1993)", "Open (1990", "2001 Space", "Late (2003)\t", "(1999) Early"]
    got = one(spark, [(t,) for t in titles], "t string", release_year("t"))
    assert got == ["1995", "2050", "2050", "2050", "2050", "2003", "2050"]


def test_tag_set_trims_dedups_and_keeps_case(spark):
    rows = [("Drama|drama| Drama |",), (None,), ("(no genres listed)",)]
    got = one(spark, rows, "g string", F.array_sort(tag_set("g")))
    assert got == [["Drama", "drama"], [], ["(no genres listed)"]]


def test_tokens_match_python_split(spark):
    texts = ["  a  bb\tccc\n", "x", "", "日本 語　テキスト"]
    got = one(spark, [(t,) for t in texts], "t string", tokens("t"))
    assert got == [t.split() for t in texts]


def test_split_part_is_null_out_of_range(spark):
    got = one(spark, [("https://a.com/x/y",), ("https://a.com/x",)], "u string", split_part("u", "/", 4))
    assert got == ["y", None]




def test_round_half_even_values(spark):
    vals = [1.015, 2.5, 0.125, -0.5, 12.345]
    got = one(spark, [(v,) for v in vals], "v double", round_half_even("v", 2))
    # Python's round on the scaled double follows the same rule.
    assert got == [round(v * 100) / 100 for v in vals]


def test_is_half_step(spark):
    vals = [0.5, 5.0, 0.0, 6.0, 3.25, None, 4.5, float("nan")]
    got = one(spark, [(v,) for v in vals], "v double", is_half_step("v"))
    assert got == [True, True, False, False, False, False, True, False]


def test_accounting_amount(spark):
    vals = ["(1148)", "(12)", "-5", " 11 ", "abc", None, "1.5", "99999999999999999999999"]
    got = one(spark, [(v,) for v in vals], "v string", accounting_amount("v"))
    assert got == [Decimal("-1148.00"), Decimal("-12.00"), Decimal("-5.00"), Decimal("11.00"), None, None, None, None]


def test_epoch_to_utc_ntz_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        got = one(spark, [(990062737,)], "e long", epoch_to_utc_ntz("e"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2001, 5, 17, 1, 25, 37)]


def test_parse_ntz_any_formats_and_junk(spark):
    fmts = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyy-MM-dd"]
    vals = ["2020-01-02 03:04:05", "2020/02/13 22:49", "2022-02-24", "junk", None, "2020-13-01 00:00:00"]
    got = one(spark, [(v,) for v in vals], "v string", parse_ntz_any("v", fmts))
    assert got == [datetime(2020, 1, 2, 3, 4, 5), datetime(2020, 2, 13, 22, 49), datetime(2022, 2, 24), None, None, None]


def test_percent_decode_matches_python_unquote(spark):
    # Made-up URL pieces, including escapes cut in the middle of a character.
    samples = ["%EB%A1%A5", "abc%ED", "x%EB%", "a+b%2D%zz", "%", "%4", "plain", "%F0%9F%98%80ok", "%C3%28"]
    got = one(spark, [(s,) for s in samples], "s string", percent_decode("s"))
    assert got == [urllib.parse.unquote(s) for s in samples]


def test_norm_name(spark):
    got = one(spark, [(" Ann LEE ",), ("   ",), (None,), ("ÉVA",)], "s string", norm_name("s"))
    assert got == ["ann lee", None, None, "éva"]


def test_seeded_u32_known_value(spark):
    got = one(spark, [(1,)], "k long", seeded_u32(33, F.lit(1)))
    assert got == [2039068170]
    assert all(0 <= v < 2 ** 32 for v in one(spark, [(i,) for i in range(50)], "k long", seeded_u32(7, "k")))
    assert not math.isnan(got[0])


def test_csv_round_trip_with_dates_and_awkward_text(spark, scratch_dir):
    from datetime import date

    from pyspark.sql import types as T

    from tessera.sources.csv_io import read_csv, write_csv

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("day", T.DateType())])
    # Made-up rows with commas, quotes, line breaks and non-ASCII text.
    rows = [(1, 'a, "quoted"\nline', date(2018, 4, 7)), (2, "빈 값", None), (3, None, date(2019, 3, 1))]
    write_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/out")
    back = sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/out", schema).collect())
    assert back == rows
    plain = f"{scratch_dir}/dates.csv"
    with open(plain, "w", encoding="utf-8") as fh:
        fh.write("id,text,day\n1,x,07-04-2018\n")
    got = read_csv(spark, plain, schema, date_format="dd-MM-yyyy").first()
    assert got.day == date(2018, 4, 7)


def test_slices_count_from_either_end(spark):
    texts = ["B-100123", "한국어abc", "ab", "", None]
    for start, stop in [(0, 2), (2, None), (-3, None), (None, -1), (-4, -1), (1, 100), (5, 2), (-100, 2)]:
        got = one(spark, [(t,) for t in texts], "t string", slice_text("t", start, stop))
        assert got == [None if t is None else t[start:stop] for t in texts], (start, stop)


def test_padding_and_masking_keep_long_and_short_texts(spark):
    assert one(spark, [(7,), (12,), (123,), (None,)], "n int", pad_start("n", 2)) == ["07", "12", "123", None]
    assert one(spark, [("B-100123",), ("abc",), ("",), (None,)], "t string", mask_start("t", 3)) == ["*****123", "***", "", None]


def test_keyed_digest_is_hmac(spark):
    import hashlib
    import hmac

    for secret in ("made-up secret", "x" * 200):
        texts = ["kim", "é" * 100, "", None]
        want = [None if t is None else hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts]
        assert one(spark, [(t,) for t in texts], "t string", keyed_digest("t", secret)) == want
