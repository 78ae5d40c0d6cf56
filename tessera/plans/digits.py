"""Handwritten-digit classification with a 100-tree random forest.

Labelled images are split by a seeded hash of ``image_id`` (one fifth held
out); the forest is fitted on the rest and labels the held-out and the
unlabelled images.  Predictions are written once per run and the confusion
matrix and error review read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fraction_cut, seeded_u32
from tessera.operators.classify import confusion_counts
from tessera.operators.forest import fit_forest
from tessera.session import file_states, run_dir
from tessera.sources.tables import read_table, table_path, write_parquet

SPLIT_SEED = 42
TEST_FRACTION = 0.2
TREES = 100

# Predictions written in this process, by input table, so the three reports of
# one run share one fitted forest.
_WRITTEN: dict[str, str] = {}


def _input_key(spark: SparkSession, base_dir: str) -> str:
    files = sorted(file_states(spark, table_path(base_dir, "digit_images")))
    return "\n".join([spark.sparkContext.applicationId, *files])


def clear_prediction_cache() -> None:
    """Forget predictions written in this process, so the next call fits again."""
    _WRITTEN.clear()


def split_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images with ``split``: 'train' / 'test' for labelled rows, 'score' for unlabelled ones."""
    img = read_table(spark, base_dir, "digit_images")
    held = seeded_u32(SPLIT_SEED, "image_id") < F.lit(fraction_cut(TEST_FRACTION))
    return img.withColumn(
        "split",
        F.when(F.col("label").isNull(), "score").when(held, "test").otherwise("train"),
    )


def digit_forest_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on training images only; write and return predictions for test and score rows."""
    key = _input_key(spark, base_dir)
    if key not in _WRITTEN:
        data = split_images(spark, base_dir)
        # Without bootstrap resampling each tree uses every training image; on
        # small labelled sets this scores several points higher.
        model = fit_forest(data.where(F.col("split") == "train"), "label", "pixels", trees=TREES,
                           seed=SPLIT_SEED, bootstrap=False)
        scored = model.transform(data.where(F.col("split") != "train")).select(
            "image_id", "split", "label", F.col("prediction").cast("long").alias("prediction")
        )
        out = run_dir(spark, "digit_predictions")
        write_parquet(scored, out)
        _WRITTEN[key] = out
    return spark.read.parquet(_WRITTEN[key]).select("image_id", "split", "label", "prediction")


def _test_predictions(spark, base_dir):
    return digit_forest_classify(spark, base_dir).where(F.col("split") == "test")


def digit_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out counts for all 100 (label, prediction) pairs, zeros included."""
    return confusion_counts(_test_predictions(spark, base_dir), "label", "prediction", 10, "images")


def digit_misclassified(spark: SparkSession, base_dir: str, true_digit: int = 4, predicted: int = 9) -> DataFrame:
    """Held-out images of ``true_digit`` predicted as ``predicted``, with their pixels."""
    wrong = _test_predictions(spark, base_dir).where(
        (F.col("label") == true_digit) & (F.col("prediction") == predicted)
    )
    pixels = read_table(spark, base_dir, "digit_images").select("image_id", "pixels")
    return wrong.join(pixels, "image_id").select("image_id", "label", "prediction", "pixels")
