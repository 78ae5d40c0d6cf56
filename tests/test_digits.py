"""Forest classification: held-out accuracy, confusion-matrix consistency, error review."""

from __future__ import annotations

from tessera.plans import digits


def test_forest_accuracy_and_reports(spark, sf001):
    digits.clear_prediction_cache()
    pred = digits.digit_forest_classify(spark, sf001).toPandas()
    images = spark.read.parquet(f"{sf001}/digit_images.parquet").toPandas()
    labelled = images.label.notna().sum()
    test = pred[pred.split == "test"]
    score = pred[pred.split == "score"]
    # Held-out and unlabelled images are scored; training images are not.
    assert len(score) == images.label.isna().sum()
    assert 0 < len(test) < labelled
    assert set(pred.prediction.unique()) <= set(range(10))
    accuracy = (test.label == test.prediction).mean()
    assert accuracy >= 0.85
    cm = digits.digit_confusion_matrix(spark, sf001).toPandas()
    assert len(cm) == 100 and cm.images.sum() == len(test)
    diag = cm[cm.label == cm.prediction].images.sum()
    assert diag == (test.label == test.prediction).sum()
    wrong = digits.digit_misclassified(spark, sf001).toPandas()
    assert ((wrong.label == 4) & (wrong.prediction == 9)).all()
    assert len(wrong) == ((test.label == 4) & (test.prediction == 9)).sum()
