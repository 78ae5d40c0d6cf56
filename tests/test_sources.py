"""Shared-folder resolution, versioned folders and the box summary's sketch mode."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera import session
from tessera.operators.distribution import box_summary
from tessera.sources import csv_io, versioned


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self):
        self.checkpoint = None

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_shared_dir_prefers_the_session_setting():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert session.shared_dir(s) == "hdfs://nn/shared/ck"


def test_shared_dir_falls_back_to_the_warehouse_and_registers_it():
    s = _Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse"})
    assert session.shared_dir(s) == "s3a://bucket/warehouse/_checkpoints"
    assert s.sparkContext.checkpoint == "s3a://bucket/warehouse/_checkpoints"


def test_versions_without_success_marker_are_skipped(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    first = versioned.commit(df, root)
    # A folder left by a writer that died before committing.
    os.makedirs(f"{root}/v-000002")
    assert [p for _, p in versioned.committed_versions(spark, root)] == [first]
    assert versioned.next_version_path(spark, root).endswith("v-000003")
    second = versioned.commit(df.withColumn("v", F.lit("b")), root)
    assert versioned.read_latest(spark, root, df.schema).first().v == "b"
    assert second.endswith("v-000003")
    assert versioned.read_all(spark, root, df.schema).count() == 2


def test_box_summary_sketch_mode_is_close_to_exact(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(50, 10, 2000).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    exact = box_summary(df, "v").first()
    approx = box_summary(df, "v", approx_accuracy=10_000).first()
    assert exact.n == approx.n == 2000
    for a, b in [(exact.q1, approx.q1), (exact.median, approx.median), (exact.q3, approx.q3)]:
        assert abs(a - b) <= 0.5


def test_csv_types_are_found_and_texts_survive(spark, scratch_dir):
    texts = [" outer ", "two\nlines", "a\r\nb", "", None, 'say "no", then', "대기", "12"]
    rows = [(i, t, f"00{i}", [1e-9, None, -999.0][i % 3], 2**53 + i, i % 2 == 0, f"2020-02-2{i}", "12\n" if i else "3") for i, t in enumerate(texts)]
    columns = "n int, label string, code string, value double, big long, even boolean, day string, lines string"
    df = spark.createDataFrame(rows, columns).withColumn("none", F.lit(None).cast("string"))
    df = df.withColumn("at", F.concat("day", F.lit(" 23:30:00.000001+09:00"))).withColumn("wall", F.concat("day", F.lit("T23:30:00")))
    csv_io.write_csv(df.repartition(3), f"{scratch_dir}/typed")
    back = csv_io.read_csv(spark, f"{scratch_dir}/typed", infer=True)
    assert [t for _, t in back.dtypes] == [
        "bigint", "string", "string", "double", "bigint", "boolean", "date", "string", "string", "timestamp", "timestamp_ntz"
    ]
    assert sorted(((r.n, r.label, r.code, r.value, r.big, r.even, str(r.day), r.lines) for r in back.collect()), key=str) == sorted(rows, key=str)
    assert back.where("n = 3").select(F.unix_micros("at")).first()[0] == 1_582_468_200_000_001
    assert str(back.where("n = 3").first().wall) == "2020-02-23 23:30:00"


def test_csv_types_of_values_that_only_look_like_numbers(spark):
    texts = spark.createDataFrame(
        [("12345678901234567890", "1", "2021-02-30", "1.5", "2021-01-01T00:00Z"), ("1", "+1", "2021-01-01", " 2", "2021-01-01T00:00")],
        "long_number string, signed string, no_day string, spaced string, mixed_zone string",
    )
    assert {t for _, t in csv_io.with_found_types(texts).dtypes} == {"string"}
    none = csv_io.with_found_types(texts.limit(0))
    assert none.count() == 0 and none.columns == texts.columns
