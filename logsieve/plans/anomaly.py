"""Anomaly jobs over host-hours: supervised scoring and unsupervised PCA residuals."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import anomaly
from logsieve.plans.views import parsed_lines
from logsieve.session import scratch_path
from logsieve.sources.tables import catalog, log_lines, window_labels


def host_hour_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per (host, clock hour) holding timed parsed lines."""
    cat = catalog(spark, root)
    timed = parsed_lines(
        log_lines(spark, root), "host", "event_time", "level", "template_id", catalog=cat, timed=True
    )
    return anomaly.host_hour_features(timed, cat)


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature rows, written once to the shared folder: models read them several times."""
    path = scratch_path(spark, "host-hours")
    host_hour_features(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def train_anomaly_model(
    spark: SparkSession, root: str, model_path: str | None = None, features: DataFrame | None = None
) -> str:
    """Train the host-hour classifier on ``window_labels`` and save it; returns its path."""
    if features is None:
        features = stored_features(spark, root)
    model = anomaly.train_classifier(features, window_labels(spark, root), catalog(spark, root))
    model_path = model_path or scratch_path(spark, "anomaly-model")
    model.write().overwrite().save(model_path)
    return model_path


def anomaly_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every host-hour for failure with a model trained on the labelled hours only.

    The trained pipeline is saved to ``model_path`` (a new folder under the shared checkpoint
    folder by default) so later data can be scored with the same model.
    """
    features = stored_features(spark, root)
    path = train_anomaly_model(spark, root, model_path, features)
    return anomaly.score(PipelineModel.load(path), features, catalog(spark, root))


def anomaly_pca(spark: SparkSession, root: str) -> DataFrame:
    """Host-hours ranked by their distance from the main subspace of template counts."""
    return anomaly.pca_residuals(stored_features(spark, root), catalog(spark, root))
