"""Model jobs: train on the log table, save the model, return what it learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import models
from logsift.session import use_utc, work_dir
from logsift.sources.tables import read_named, read_request_log, stored


def _logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_request_log(spark, base)


def error_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the error-risk model; return its probability per feature combination."""
    model, services = models.train_error_risk(_logs(spark, base))
    path = work_dir(spark, "error_risk_model")
    models.save_error_risk(model, services, path)
    saved, _ = models.load_error_risk(spark, path)
    return saved.select(*models.RISK_FEATURES, "error_probability")


def latency_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the latency baseline; return the requests it flags as anomalous."""
    logs = _logs(spark, base)
    path = work_dir(spark, "latency_baseline")
    models.train_latency_baseline(logs).write.mode("overwrite").parquet(path)
    return models.flag_latency_anomalies(logs, spark.read.parquet(path))


def user_behavior_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster users by request mix, error share, latency and volume; save the fitted model."""
    logs = _logs(spark, base)
    features, mix = models.user_features(logs)
    model, prepared = models.train_user_clusters(stored(features, "user_features"), mix)
    model.write().overwrite().save(work_dir(spark, "user_clusters"))
    return models.assign_clusters(model, prepared, read_named(spark, base, "accounts"))
