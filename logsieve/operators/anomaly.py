"""Anomaly detection over host-hours, from their event counts.

Every (host, clock hour) with timed lines becomes one feature row: lines per catalog template
(OTHER included), lines per level and all lines. The feature width is fixed by the catalog, so
one grouped aggregation with conditional counts builds the matrix; no pivot discovery pass and
no Python. Models come from Spark ML: a logistic regression trained on labelled hours, and a
PCA subspace whose residual flags hours unlike the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators.timeline import hour_start
from logsieve.functions.templates import OTHER, Catalog
from logsieve.operators.hosts import PIVOT_LEVELS


def feature_names(catalog: Catalog) -> list[str]:
    """Feature column names: one per catalog template plus OTHER, per pooled level, and all lines."""
    templates = [f"t_{i}" for i in range(len(catalog.templates) + 1)]
    return templates + [f"lvl_{name}" for name in PIVOT_LEVELS] + ["lvl_other", "lines"]


def feature_aggregates(catalog: Catalog) -> list[Column]:
    """Conditional counts, one per feature, over lines with ``template_id`` and ``level``."""
    ids = [t.template_id for t in catalog.templates] + [OTHER]
    names = feature_names(catalog)
    level = F.col("level")
    conditions = [F.col("template_id") == F.lit(i) for i in ids]
    conditions += [level == F.lit(name) for name in PIVOT_LEVELS]
    conditions += [~level.isin(*PIVOT_LEVELS)]
    counts = [F.sum(F.when(c, 1).otherwise(0)).cast("double") for c in conditions]
    counts.append(F.count(F.lit(1)).cast("double"))
    return [expr.alias(name) for expr, name in zip(counts, names)]


def host_hour_features(timed: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per (host, window_start) with the feature columns."""
    hour = hour_start()
    return timed.groupBy("host", hour.alias("window_start")).agg(*feature_aggregates(catalog))


def _log_scaled(frame: DataFrame, names: list[str]) -> DataFrame:
    return frame.select(
        "*", *[F.log1p(F.col(n)).alias(f"log_{n}") for n in names]
    )


def build_classifier(names: list[str]) -> Pipeline:
    """Assemble the log-scaled counts, standardize them and fit a logistic regression."""
    assembler = VectorAssembler(inputCols=[f"log_{n}" for n in names], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=200, regParam=0.001, standardization=False
    )
    return Pipeline(stages=[assembler, scaler, model])


def train_classifier(features: DataFrame, labels: DataFrame, catalog: Catalog) -> PipelineModel:
    """Fit on the labelled host-hours only."""
    names = feature_names(catalog)
    labelled = features.join(
        labels.select("host", "window_start", F.col("anomalous").cast("double").alias("label")),
        ["host", "window_start"],
    )
    return build_classifier(names).fit(_log_scaled(labelled, names))


def score(model: PipelineModel, features: DataFrame, catalog: Catalog) -> DataFrame:
    """``host, window_start, score, predicted`` for every feature row."""
    names = feature_names(catalog)
    scored = model.transform(_log_scaled(features, names))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "host",
        "window_start",
        probability.alias("score"),
        (probability >= F.lit(0.5)).cast("int").alias("predicted"),
    )


def pca_residuals(features: DataFrame, catalog: Catalog, variance: float = 0.9, sigmas: float = 3.0) -> DataFrame:
    """Distance of each host-hour from the principal subspace of all hours.

    The template counts are log-scaled and standardized; the subspace keeps the fewest
    components that explain ``variance`` of the total. With orthonormal components the squared
    residual is ``|x|^2 - |P^T x|^2``, computed with array functions. Hours whose residual
    exceeds the mean by ``sigmas`` standard deviations are flagged.
    """
    names = [n for n in feature_names(catalog) if n.startswith("t_")]
    frame = _log_scaled(features, names)
    assembled = VectorAssembler(inputCols=[f"log_{n}" for n in names], outputCol="raw").transform(frame)
    scaled = StandardScaler(inputCol="raw", outputCol="x", withMean=True).fit(assembled).transform(assembled)
    full = PCA(k=len(names), inputCol="x", outputCol="z").fit(scaled)
    explained = full.explainedVariance.toArray()
    total, k = 0.0, 0
    for share in explained:
        total += float(share)
        k += 1
        if total >= variance:
            break
    projected = PCA(k=k, inputCol="x", outputCol="z").fit(scaled).transform(scaled)

    def squared_norm(vector: Column) -> Column:
        return F.aggregate(vector_to_array(vector), F.lit(0.0), lambda acc, v: acc + v * v)

    residual = projected.select(
        "host",
        "window_start",
        F.col("lines").cast("bigint").alias("n"),
        F.greatest(squared_norm(F.col("x")) - squared_norm(F.col("z")), F.lit(0.0)).alias("spe"),
    )
    stats = residual.agg(F.avg("spe").alias("m"), F.stddev_pop("spe").alias("s")).collect()[0]
    limit = float(stats["m"] or 0.0) + sigmas * float(stats["s"] or 0.0)
    return residual.withColumn("components", F.lit(k)).withColumn(
        "is_anomaly", F.col("spe") > F.lit(limit)
    )
