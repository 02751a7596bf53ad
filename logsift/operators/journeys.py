"""What happens to a user over time: steps through a purchase, and errors that follow errors.

A busy user may own a large share of the log, so nothing here gathers a user's requests.
Both operators reduce requests to a few times per user and period and join those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, exact_div, percent, utc_date
from logsift.sources.tables import stored

#: From sign-in through basket and order to payment.
CHECKOUT_STEPS = ("/v1/signin", "/v1/basket", "/v1/orders/submit", "/v1/billing/charge")


def checkout_funnel(logs: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """Per UTC day and step: the users who reach it, and their share of those who reach the first.

    A user reaches a step at the earliest successful request to it after the step
    before was reached on the same day. Requests without a user or a time are left out.
    """
    good = F.coalesce(F.col("level") != "ERROR", F.lit(True)) & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    visits = stored(
        logs.where(good & F.col("endpoint").isin(*steps))
        .select(utc_date("timestamp").alias("day"), "user_id", "endpoint", F.col("timestamp").alias("at"))
        .distinct(),
        "checkout_funnel",
    )
    reached = visits.where(F.col("endpoint") == steps[0]).groupBy("day", "user_id").agg(F.min("at").alias("step_1"))
    for i, endpoint in enumerate(steps[1:], 2):
        earlier = [f"step_{k}" for k in range(1, i)]
        reached = (
            reached.join(visits.where(F.col("endpoint") == endpoint).drop("endpoint"), ["day", "user_id"], "left")
            .groupBy("day", "user_id", *earlier)
            .agg(F.min(F.when(F.col("at") > F.col(earlier[-1]), F.col("at"))).alias(f"step_{i}"))
        )
    daily = reached.groupBy("day").agg(*(F.count(f"step_{i}").alias(f"step_{i}") for i in range(1, len(steps) + 1)))
    rows = F.array(
        *(
            F.struct(F.lit(i).alias("step"), F.lit(endpoint).alias("endpoint"), F.col(f"step_{i}").alias("users"))
            for i, endpoint in enumerate(steps, 1)
        )
    )
    return daily.select("day", "step_1", F.inline(rows)).select(
        "day", "step", "endpoint", "users", percent("users", "step_1").alias("share_pct")
    )


# The same report for the default steps.
CHECKOUT_FUNNEL_SQL = """
WITH visits AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, user_id, endpoint, "timestamp" AS moment
  FROM request_log WHERE level IS DISTINCT FROM 'ERROR' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
s1 AS (SELECT day, user_id, min(moment) AS moment FROM visits WHERE endpoint = '/v1/signin' GROUP BY 1, 2),
s2 AS (SELECT day, user_id, min(v.moment) AS moment FROM visits v JOIN s1 USING (day, user_id)
       WHERE endpoint = '/v1/basket' AND v.moment > s1.moment GROUP BY 1, 2),
s3 AS (SELECT day, user_id, min(v.moment) AS moment FROM visits v JOIN s2 USING (day, user_id)
       WHERE endpoint = '/v1/orders/submit' AND v.moment > s2.moment GROUP BY 1, 2),
s4 AS (SELECT day, user_id, min(v.moment) AS moment FROM visits v JOIN s3 USING (day, user_id)
       WHERE endpoint = '/v1/billing/charge' AND v.moment > s3.moment GROUP BY 1, 2),
reached AS (SELECT day, 1 AS step FROM s1 UNION ALL SELECT day, 2 FROM s2
            UNION ALL SELECT day, 3 FROM s3 UNION ALL SELECT day, 4 FROM s4),
names(step, endpoint) AS (VALUES (1, '/v1/signin'), (2, '/v1/basket'), (3, '/v1/orders/submit'), (4, '/v1/billing/charge'))
SELECT d.day, n.step, n.endpoint, count(r.step) AS users, count(r.step)::DOUBLE / d.users * 100 AS share_pct
FROM (SELECT day, count(*) AS users FROM s1 GROUP BY day) d CROSS JOIN names n
LEFT JOIN reached r ON r.day = d.day AND r.step = n.step
GROUP BY d.day, n.step, n.endpoint, d.users
"""


def error_cascades(logs: DataFrame, span_seconds: int = 60) -> DataFrame:
    """For each pair of services: how often errors of one come shortly before or after errors of the other.

    An error of ``service`` is followed (preceded) if the same user has an error of
    ``next_service`` at most ``span_seconds`` later (earlier), but not at the same
    moment. It counts once however many there are. Pairs without either are left out.

    Time is cut into slots as long as the span. The first and last error in a slot and
    in those beside it then decide whether one lies within the span, so errors are
    never paired with each other.
    """
    span = span_seconds * 1_000_000
    known = F.col("service").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    errors = (
        logs.where((F.col("level") == "ERROR") & known)
        .groupBy("service", "user_id", F.unix_micros("timestamp").alias("at"))
        .agg(count_rows().alias("errors"))
        .withColumn("slot", F.col("at") - F.pmod("at", F.lit(span)))
    )
    errors = stored(errors, "error_cascades")
    ends = errors.groupBy("user_id", "slot", F.col("service").alias("next_service")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    seen_from = F.explode(F.array(*(F.lit(side) for side in (-1, 0, 1)))).alias("side")
    only = lambda side, value: F.when(F.col("side") == side, F.col(value))
    nearby = (
        ends.select("*", seen_from)
        .groupBy("user_id", (F.col("slot") - F.col("side") * span).alias("slot"), "next_service")
        .agg(
            F.max(only(-1, "last")).alias("last_before"),
            F.min(only(0, "first")).alias("first"),
            F.max(only(0, "last")).alias("last"),
            F.min(only(1, "first")).alias("first_after"),
        )
    )
    any_of = lambda *tests: F.greatest(*(F.coalesce(test, F.lit(False)) for test in tests))
    followed = any_of(F.col("last") > F.col("at"), F.col("first_after") <= F.col("at") + span)
    preceded = any_of(F.col("first") < F.col("at"), F.col("last_before") >= F.col("at") - span)
    pairs = (
        errors.join(nearby, ["user_id", "slot"])
        .where(F.col("service") != F.col("next_service"))
        .groupBy("service", "next_service")
        .agg(
            F.sum(F.when(followed, F.col("errors")).otherwise(0)).alias("followed_errors"),
            F.sum(F.when(preceded, F.col("errors")).otherwise(0)).alias("preceded_errors"),
        )
        .where("followed_errors + preceded_errors > 0")
    )
    totals = errors.groupBy("service").agg(F.sum("errors").alias("errors"))
    return pairs.join(totals, "service").select(
        "service",
        "next_service",
        "errors",
        "followed_errors",
        "preceded_errors",
        percent("followed_errors", "errors").alias("followed_pct"),
    )


# The same report for the default span of 60 seconds.
ERROR_CASCADES_SQL = """
WITH errors AS (
  SELECT row_number() OVER () AS id, service, user_id, "timestamp" AS moment FROM request_log
  WHERE level = 'ERROR' AND service IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
near AS (
  SELECT DISTINCT a.id, a.service, b.service AS next_service, b.moment > a.moment AS follows
  FROM errors a JOIN errors b ON a.user_id = b.user_id AND a.service <> b.service AND a.moment <> b.moment
   AND b.moment BETWEEN a.moment - INTERVAL 60 SECOND AND a.moment + INTERVAL 60 SECOND)
SELECT service, next_service, t.errors, count(*) FILTER (WHERE follows) AS followed_errors,
       count(*) FILTER (WHERE NOT follows) AS preceded_errors,
       (count(*) FILTER (WHERE follows))::DOUBLE / t.errors * 100 AS followed_pct
FROM near JOIN (SELECT service, count(*) AS errors FROM errors GROUP BY service) t USING (service)
GROUP BY service, next_service, t.errors
"""


def last_success_before_error(logs: DataFrame) -> DataFrame:
    """Every failed request with the same user's last successful request strictly before it.

    Returns the error's timestamp, user_id, service, endpoint and error_code, with
    last_success_at, last_success_endpoint (the smallest of several at that time) and
    seconds_since_success; these are null if there is none.

    A success is looked for within the error's own minute first. Beyond it, the last
    success of each earlier minute is enough, so a busy user is spread over as many tasks
    as there are minutes.
    """
    minute, place = 60_000_000, ["user_id", "minute"]
    failed = F.coalesce(F.col("level") == "ERROR", F.lit(False))
    placed = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    error = ["timestamp", "user_id", "service", "endpoint", "error_code"]
    at = F.unix_micros("timestamp")
    good = logs.where(~failed & placed).select("user_id", at.alias("at"), F.struct("endpoint").alias("success"))
    errors = logs.where(failed & placed).select("user_id", at.alias("at"), F.struct(*error).alias("error"))
    both = good.unionByName(errors, allowMissingColumns=True).withColumn("minute", exact_div(F.col("at"), minute))

    smallest = F.min("success.endpoint").over(Window.partitionBy(*place, "at"))
    success = F.when(F.col("success").isNotNull(), F.struct("at", smallest.alias("endpoint")))
    both = both.repartition(*place).withColumn("success", success)

    before = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("success").over(before)).where(F.col("error").isNotNull())
    earlier = Window.partitionBy("user_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = both.groupBy(*place).agg(F.max("success").alias("success"), F.count("error").alias("errors"))
    minutes = minutes.withColumn("far", F.max("success").over(earlier)).where(F.col("errors") > 0).select(*place, "far")
    found = near.join(minutes, place).select("error.*", "at", F.coalesce("near", "far").alias("last"))
    nothing = logs.where(failed & ~placed).select(*error, F.lit(None).cast("long").alias("at"), F.lit(None).cast("struct<at:long,endpoint:string>").alias("last"))
    return found.unionByName(nothing).select(
        *error,
        F.timestamp_micros("last.at").alias("last_success_at"),
        F.col("last.endpoint").alias("last_success_endpoint"),
        ((F.col("at") - F.col("last.at")) / 1e6).alias("seconds_since_success"),
    )


LAST_SUCCESS_BEFORE_ERROR_SQL = """
WITH good AS (
  SELECT user_id, "timestamp" AS moment, min(endpoint) AS endpoint FROM request_log
  WHERE level IS DISTINCT FROM 'ERROR' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT e."timestamp", e.user_id, e.service, e.endpoint, e.error_code, g.moment AS last_success_at,
       g.endpoint AS last_success_endpoint,
       (epoch_us(e."timestamp") - epoch_us(g.moment)) / 1e6 AS seconds_since_success
FROM (SELECT * FROM request_log WHERE level = 'ERROR') e
ASOF LEFT JOIN good g ON e.user_id = g.user_id AND e."timestamp" > g.moment
"""
