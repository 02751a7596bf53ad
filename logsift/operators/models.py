"""Learned models over the logs: error risk, latency anomalies, user behaviour clusters.

All three train with grouped aggregations (and MLlib for the clusters), so
training cost grows with the number of feature combinations, not with a
driver-side loop over rows; each trained model is a small table or an MLlib
model that is saved and later joined to new rows for scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_hour
from logsift.schema import LOG_FIELDS

RISK_FEATURES = ["service", "endpoint", "region", "hour"]
VALID_LEVELS = ["INFO", "WARN", "ERROR"]

# Smallest and largest probability the risk model gives, so no row is certain.
PROBABILITY_FLOOR = 1e-4


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def risk_training_rows(logs: DataFrame) -> DataFrame:
    """Rows with a valid level, their features and a 0/1 error label."""
    return logs.where(F.col("level").isin(VALID_LEVELS)).select(
        "service",
        "endpoint",
        "region",
        utc_hour("timestamp").alias("hour"),
        (F.col("level") == F.lit("ERROR")).cast("int").alias("label"),
    )


def train_error_risk(logs: DataFrame, prior_rows: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """Error probability per (service, endpoint, region, hour) combination.

    Each combination's error share is shrunk toward its service's share with the
    weight of ``prior_rows`` pseudo-rows (an empirical-Bayes estimate), so a
    combination seen a few times stays close to its service and a frequent one
    follows its own data. The probabilities of each service are then rescaled so
    that, weighted by rows, they average exactly to the service's error share,
    and are kept inside [PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR].

    Returns the combination table (with its training ``rows``) and the
    per-service table used for combinations never seen in training.
    """
    rows = risk_training_rows(logs)
    combos = rows.groupBy(*RISK_FEATURES).agg(count_rows().alias("rows"), F.sum("label").alias("errors"))
    by_service = Window.partitionBy("service")
    service_rows = F.sum("rows").over(by_service)
    service_errors = F.sum("errors").over(by_service)
    shrunk = combos.withColumn("_share", service_errors / service_rows).withColumn(
        "_raw", (F.col("errors") + F.lit(prior_rows) * F.col("_share")) / (F.col("rows") + F.lit(prior_rows))
    )
    calibrated = shrunk.withColumn(
        "_scaled",
        F.when(
            F.sum(F.col("rows") * F.col("_raw")).over(by_service) > 0,
            F.col("_raw") * service_errors / F.sum(F.col("rows") * F.col("_raw")).over(by_service),
        ).otherwise(F.col("_raw")),
    )
    clipped = F.least(F.greatest(F.col("_scaled"), F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
    model = calibrated.select(*RISK_FEATURES, clipped.alias("error_probability"), "rows")
    services = rows.groupBy("service").agg(
        F.least(
            F.greatest(F.avg("label"), F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR)
        ).alias("service_probability")
    )
    return model, services


def save_error_risk(model: DataFrame, services: DataFrame, path: str) -> None:
    model.write.mode("overwrite").parquet(f"{path}/combinations")
    services.write.mode("overwrite").parquet(f"{path}/services")


def load_error_risk(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/combinations"), spark.read.parquet(f"{path}/services")


def score_error_risk(logs: DataFrame, model: DataFrame, services: DataFrame) -> DataFrame:
    """Add ``error_probability`` to log rows: their combination's, else their service's.

    Both model tables hold one row per combination or service; adaptive execution
    broadcasts them when they are small and shuffles otherwise.
    """
    featured = logs.withColumn("hour", utc_hour("timestamp"))
    with_combo = _null_safe_join(featured, model.drop("rows"), RISK_FEATURES)
    with_service = _null_safe_join(with_combo, services, ["service"])
    return with_service.withColumn(
        "error_probability", F.coalesce("error_probability", "service_probability")
    ).drop("service_probability")


def log_loss(label: Column, p: Column) -> Column:
    return -(label * F.log(p) + (F.lit(1) - label) * F.log(F.lit(1) - p))


# ---------------------------------------------------------------- latency anomalies

ANOMALY_Z = 4.0
MIN_BASELINE_ROWS = 30


def _log_latency(rt: str = "response_time") -> Column:
    return F.log1p(F.col(rt).cast("double"))


def train_latency_baseline(logs: DataFrame) -> DataFrame:
    """Normal latency per (endpoint, UTC hour of day): mean and spread of log(1 + ms).

    Only non-negative latencies train the baseline; the statistics are
    mergeable, so hot endpoints cost one partial aggregate per task.
    """
    valid = logs.where(F.col("response_time") >= 0).withColumn("hour", utc_hour("timestamp"))
    return valid.groupBy("endpoint", "hour").agg(
        count_rows().alias("baseline_rows"),
        F.avg(_log_latency()).alias("log_mean"),
        F.stddev_samp(_log_latency()).alias("log_std"),
    )


def _endpoint_baseline(baseline: DataFrame) -> DataFrame:
    """Normal latency per endpoint over all hours, combined from the hourly counts, means and spreads."""
    rows, mean = F.col("baseline_rows"), F.col("log_mean")
    squares = F.coalesce((rows - 1) * F.col("log_std") ** 2, F.lit(0.0)) + rows * mean**2
    sums = baseline.groupBy("endpoint").agg(
        F.sum(rows).alias("n"), F.sum(rows * mean).alias("total"), F.sum(squares).alias("squares")
    )
    mean = F.col("total") / F.col("n")
    spread = F.greatest(F.col("squares") - F.col("n") * mean**2, F.lit(0.0))
    return sums.select("endpoint", mean.alias("all_mean"), F.sqrt(F.try_divide(spread, F.col("n") - 1)).alias("all_std"))


def flag_latency_anomalies(logs: DataFrame, baseline: DataFrame, z: float = ANOMALY_Z, min_rows: int = MIN_BASELINE_ROWS) -> DataFrame:
    """Requests far outside their endpoint's usual latency for the hour, or with an invalid latency.

    A request is flagged when its log latency is more than ``z`` standard deviations
    from the baseline mean, or when its latency is negative. Hours with fewer than
    ``min_rows`` rows use the endpoint's baseline over all hours. Adds the expected
    latency, the upper bound of normal, the z-score and the reason.
    """
    featured = logs.withColumn("hour", utc_hour("timestamp"))
    joined = _null_safe_join(featured, baseline, ["endpoint", "hour"])
    joined = _null_safe_join(joined, _endpoint_baseline(baseline), ["endpoint"])
    full = F.coalesce((F.col("baseline_rows") >= min_rows) & (F.col("log_std") > 0), F.lit(False))
    joined = joined.withColumn("log_mean", F.when(full, F.col("log_mean")).otherwise(F.col("all_mean")))
    joined = joined.withColumn("log_std", F.when(full, F.col("log_std")).otherwise(F.col("all_std")))
    usable = (F.col("log_std") > 0) & (F.col("response_time") >= 0)
    scored = joined.withColumn("z_score", F.when(usable, (_log_latency() - F.col("log_mean")) / F.col("log_std")))
    reason = (
        F.when(F.col("response_time") < 0, F.lit("invalid_latency"))
        .when(F.col("z_score") > z, F.lit("slow"))
        .when(F.col("z_score") < -z, F.lit("fast"))
    )
    return (
        scored.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            *LOG_FIELDS,
            "hour",
            F.expm1("log_mean").alias("expected_response_time"),
            F.expm1(F.col("log_mean") + F.lit(z) * F.col("log_std")).alias("upper_normal_response_time"),
            "z_score",
            "reason",
        )
    )


# ---------------------------------------------------------------- user clusters

CLUSTER_K = 4


def user_features(logs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per user: request mix over all services, error share, latency and volume.

    Service names are compared trimmed and lower-cased here, so spelling
    variants of one service share a mix column. There is one mix column per service,
    so their names, a small aggregate, are read on the driver.
    """
    named = logs.where(F.col("user_id").isNotNull()).withColumn("_svc", F.lower(F.trim("service")))
    services = sorted(r["_svc"] for r in named.where(F.col("_svc").isNotNull()).select("_svc").distinct().collect())
    mix = [F.avg((F.col("_svc") == F.lit(s)).cast("double")).alias(f"share_{i}") for i, s in enumerate(services)]
    features = named.groupBy("user_id").agg(
        count_rows().alias("request_count"),
        F.avg((F.col("level") == F.lit("ERROR")).cast("double")).alias("error_share"),
        F.avg(F.when(F.col("response_time") >= 0, F.col("response_time"))).alias("avg_response_time"),
        *mix,
    )
    features = features.fillna(0.0, subset=["error_share", "avg_response_time"])
    return features, [f"share_{i}" for i in range(len(services))]


def train_user_clusters(features: DataFrame, mix_cols: list[str], k: int = CLUSTER_K, seed: int = 7):
    """Standardise the features and fit k-means; returns the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prepared = features.withColumn("log_requests", F.log1p("request_count")).withColumn(
        "log_latency", F.log1p("avg_response_time")
    )
    inputs = ["log_requests", "error_share", "log_latency", *mix_cols]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    return pipeline.fit(prepared), prepared


def assign_clusters(model, prepared: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Each user's cluster with the features that describe it (and its account tier)."""
    out = model.transform(prepared).select(
        "user_id", "cluster", "request_count", "error_share", "avg_response_time", *[
            c for c in prepared.columns if c.startswith("share_")
        ]
    )
    if accounts is not None:
        out = out.join(accounts.select("user_id", "tier", "is_internal"), on="user_id", how="left")
    return out
