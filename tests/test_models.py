"""Models: error-risk quality, latency baseline against pandas, cluster save/reload."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logsift.operators import models
from logsift.plans import models as jobs
from logsift.session import work_dir
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_risk_quality(spark, scale):
    base = scale_dir(scale)
    logs = spark.read.parquet(f"{base}/request_log.parquet")
    model, services = models.train_error_risk(logs)
    probs = model.select(F.min("error_probability"), F.max("error_probability")).first()
    assert 0 < probs[0] and probs[1] < 1
    rows = models.risk_training_rows(logs)
    scored = rows.join(
        model.drop("rows").withColumnRenamed("service", "s").withColumnRenamed("endpoint", "e")
        .withColumnRenamed("region", "r").withColumnRenamed("hour", "h"),
        rows["service"].eqNullSafe(F.col("s")) & rows["endpoint"].eqNullSafe(F.col("e"))
        & rows["region"].eqNullSafe(F.col("r")) & rows["hour"].eqNullSafe(F.col("h")),
    )
    assert scored.count() == rows.count()
    share = F.avg("label").over(__import__("pyspark.sql").sql.Window.partitionBy("service"))
    with_share = scored.withColumn("share", share)
    safe_share = F.least(F.greatest("share", F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = with_share.agg(
        F.avg(models.log_loss(F.col("label"), F.col("error_probability"))).alias("model"),
        F.avg(F.when((F.col("share") == 0) | (F.col("share") == 1), F.lit(0.0))
              .otherwise(models.log_loss(F.col("label"), safe_share))).alias("baseline"),
    ).first()
    assert loss["model"] <= 1.02 * loss["baseline"]
    per_service = scored.groupBy("service").agg(F.avg("error_probability").alias("p"), F.avg("label").alias("y"))
    worst = per_service.select(F.max(F.abs(F.col("p") - F.col("y")))).first()[0]
    assert worst * 100 <= 0.5


def test_error_risk_saved_model_scores_rows(spark, sf0001):
    result = jobs.error_risk_model(spark, sf0001)
    assert result.count() == result.select(*models.RISK_FEATURES).distinct().count()
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    model, services = models.train_error_risk(logs)
    path = work_dir(spark, "test_risk")
    models.save_error_risk(model, services, path)
    saved, saved_services = models.load_error_risk(spark, path)
    scored = models.score_error_risk(logs, saved, saved_services)
    assert scored.count() == logs.count()
    assert scored.where(F.col("service").isNotNull() & F.col("error_probability").isNull()).count() == 0


def test_latency_baseline_matches_pandas(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    base = {(r.endpoint, r.hour): r for r in models.train_latency_baseline(logs).collect()}
    pdf = logs.select("endpoint", "timestamp", "response_time").toPandas()
    pdf = pdf[pdf.response_time >= 0].copy()
    pdf["hour"] = pdf.timestamp.dt.hour
    pdf["lg"] = pdf.response_time.astype(float).map(math.log1p)
    for (ep, hr), g in pdf.groupby(["endpoint", "hour"], dropna=False):
        key = (None if isinstance(ep, float) else ep, None if hr != hr else int(hr))
        if key not in base:
            continue
        row = base[key]
        assert row.baseline_rows == len(g)
        assert row.log_mean == pytest.approx(g.lg.mean())
    assert sum(r.baseline_rows for r in base.values()) == logs.where("response_time >= 0").count()


def test_flagged_requests_are_outside_normal(spark, sf001):
    flagged = jobs.latency_anomaly_model(spark, sf001)
    bad = flagged.where(
        ~((F.col("reason") == "invalid_latency") & (F.col("response_time") < 0))
        & ~((F.col("reason") == "slow") & (F.col("z_score") > models.ANOMALY_Z))
        & ~((F.col("reason") == "fast") & (F.col("z_score") < -models.ANOMALY_Z))
    )
    assert bad.count() == 0
    assert flagged.where("reason = 'slow'").count() > 0


def test_user_clusters_cover_users_and_reload(spark, sf001):
    from pyspark.ml import PipelineModel

    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    features, mix = models.user_features(logs)
    model, prepared = models.train_user_clusters(features, mix)
    path = work_dir(spark, "test_clusters")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = {r.user_id: r.cluster for r in model.transform(prepared).select("user_id", "cluster").collect()}
    b = {r.user_id: r.cluster for r in reloaded.transform(prepared).select("user_id", "cluster").collect()}
    assert a == b
    users = logs.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert len(a) == users and len(set(a.values())) == models.CLUSTER_K
    out = jobs.user_behavior_clusters(spark, sf001)
    assert out.count() == users


def test_unseen_combination_falls_back_to_its_service(spark, sf0001):
    import datetime as dt

    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    model, services = models.train_error_risk(logs)
    # A made-up request on an endpoint never seen in training.
    row = logs.where("service = 'billing-service'").limit(1).withColumn("endpoint", F.lit("/v9/never-seen"))
    row = row.withColumn("timestamp", F.lit(dt.datetime(2026, 3, 5, 12, 0)))
    scored = models.score_error_risk(row, model, services).first()
    expected = services.where("service = 'billing-service'").first().service_probability
    assert scored.error_probability == pytest.approx(expected)
