"""The failure classifier against its labelled hours, and the residuals against all hours."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from logsieve.plans import anomaly
from logsieve.sources.tables import window_labels


def test_classifier_agrees_with_labels(spark, sf001):
    scored = anomaly.anomaly_classifier(spark, sf001)
    labels = window_labels(spark, sf001).select(
        "host", "window_start", F.col("anomalous").cast("double").alias("label")
    )
    judged = scored.join(labels, ["host", "window_start"]).cache()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    assert evaluator.evaluate(judged) >= 0.85
    assert judged.where("predicted = label").count() >= 0.9 * judged.count()


def test_residuals_cover_every_hour_and_flag_few(spark, sf001):
    hours = anomaly.host_hour_features(spark, sf001).count()
    rows = anomaly.anomaly_pca(spark, sf001).cache()
    assert rows.count() == hours
    assert rows.where("spe < 0 or spe is null").isEmpty()
    assert 0 < rows.where("is_anomaly").count() < 0.1 * hours
