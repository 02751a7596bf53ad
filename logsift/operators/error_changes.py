"""Which parts of the traffic a change in errors comes from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import utc_date
from logsift.operators.intake import on_days

_PARTS = ("service", "endpoint", "region")


def explain_error_change(
    logs: DataFrame, before: dt.date = dt.date(2026, 3, 12), after: dt.date = dt.date(2026, 3, 13)
) -> DataFrame:
    """Requests and errors on two UTC days by every subset of service, endpoint and region.

    ``grouped_by`` names the subset; the columns outside it are null. ``expected_errors``
    is what the later day would have had at the error rate of the earlier one, null if
    that had no requests; errors beyond it are not explained by traffic. The log is read
    once, and only these two days of it; the subsets are added up from its group counts.
    """
    counts = []
    for name, day in (("before", before), ("after", after)):
        here = utc_date("timestamp") == F.lit(day)
        counts += [
            F.count_if(here).alias(f"requests_{name}"),
            F.count_if(here & (F.col("level") == "ERROR")).alias(f"errors_{name}"),
        ]
    names = ["requests_before", "requests_after", "errors_before", "errors_after"]
    grouped = F.concat_ws(",", *(F.when(F.grouping(part) == 0, F.lit(part)) for part in _PARTS))
    expected = F.try_divide(F.col("requests_after").cast("double") * F.col("errors_before"), F.col("requests_before"))
    return (
        logs.where(on_days([before, after]))
        .groupBy(*_PARTS)
        .agg(*counts)
        .cube(*_PARTS)
        .agg(grouped.alias("grouped_by"), *(F.sum(name).alias(name) for name in names))
        .select("grouped_by", *_PARTS, *names, expected.alias("expected_errors"))
    )


# The same report for the default days.
EXPLAIN_ERROR_CHANGE_SQL = """
WITH days AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) = DATE '2026-03-13' AS later FROM request_log
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) IN (DATE '2026-03-12', DATE '2026-03-13')),
counts AS (
  SELECT concat_ws(',', CASE WHEN grouping(service) = 0 THEN 'service' END, CASE WHEN grouping(endpoint) = 0 THEN 'endpoint' END,
                   CASE WHEN grouping(region) = 0 THEN 'region' END) AS grouped_by,
         service, endpoint, region,
         count(*) FILTER (WHERE NOT later) AS requests_before, count(*) FILTER (WHERE later) AS requests_after,
         count(*) FILTER (WHERE NOT later AND level = 'ERROR') AS errors_before,
         count(*) FILTER (WHERE later AND level = 'ERROR') AS errors_after
  FROM days GROUP BY CUBE (service, endpoint, region))
SELECT *, requests_after::DOUBLE * errors_before / nullif(requests_before, 0) AS expected_errors
FROM counts WHERE requests_before + requests_after > 0
"""
