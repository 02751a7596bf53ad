"""Request forecasts for capacity planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import MICROS_PER_HOUR, utc_hour


def request_forecast(
    logs: DataFrame, forecast_day: dt.date = dt.date(2026, 3, 14), *, days: int = 7, prior: float = 500.0
) -> DataFrame:
    """Forecast each service's requests in every hour of a UTC day, beside what really came.

    A service keeps its daily volume of the last ``days`` days. Its share of an hour is
    its own share over those days, drawn towards that of all services as if ``prior``
    more requests had followed it: services with little traffic borrow the common
    daily rhythm, busy ones keep their own. Services without a request before the day
    are left out; a null service is one of its own. The log is read once.
    """
    start = dt.datetime.combine(forecast_day, dt.time(), dt.timezone.utc)
    at = F.col("timestamp")
    hourly = (
        logs.where(at < start + dt.timedelta(days=1))
        .groupBy("service", utc_hour("timestamp").alias("hour"))
        .agg(
            F.count_if(at < start).alias("earlier"),
            F.count_if((at >= start - dt.timedelta(days=days)) & (at < start)).alias("recent"),
            F.count_if(at >= start).alias("actual"),
        )
    )
    in_hour = lambda name, hour: F.sum(F.when(F.col("hour") == hour, F.col(name)).otherwise(0)).alias(name)
    by_hour = F.array(*(F.struct(F.lit(h).alias("hour"), in_hour("recent", h), in_hour("actual", h)) for h in range(24)))
    services = hourly.groupBy("service").agg(F.sum("earlier").alias("earlier"), F.sum("recent").alias("total"), by_hour.alias("hours"))
    rows = services.where("earlier > 0").select("service", "total", F.inline("hours"))
    same_hour = Window.partitionBy("hour")
    common = F.coalesce(F.try_divide(F.sum("recent").over(same_hour), F.sum("total").over(same_hour)), F.lit(0.0))
    share = (F.col("recent") + prior * common) / (F.col("total") + prior)
    return rows.select(
        "service",
        F.timestamp_micros(F.lit(int(start.timestamp()) * 1_000_000) + F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        (F.col("total") / days * share).alias("predicted_requests"),
        F.col("actual").alias("actual_requests"),
    )
