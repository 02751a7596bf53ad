"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from logsift.plans import reports as jobs
from tests.conftest import scale_dir


def exact_values(spark, base, key):
    cols = list(dict.fromkeys([key, "response_time", "user_id", "ip"]))
    return spark.read.parquet(f"{base}/request_log.parquet").select(*cols).toPandas()


def within_rank(values: list[int], got: int | None, q: float) -> bool:
    n = len(values)
    if n == 0:
        return got is None
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_rank_error(spark, scale):
    base = scale_dir(scale)
    pdf = exact_values(spark, base, "service")
    for r in jobs.approx_latency_quantiles(spark, base).collect():
        group = pdf[pdf.service.isna()] if r.service is None else pdf[pdf.service == r.service]
        vals = [int(v) for v in group.response_time.dropna()]
        assert r.request_count == len(group)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert within_rank(vals, got, q), (r.service, q, got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_endpoint_percentiles_rank_error(spark, scale):
    base = scale_dir(scale)
    pdf = exact_values(spark, base, "endpoint")
    for r in jobs.response_time_metrics(spark, base).collect():
        group = pdf[pdf.endpoint.isna()] if r.endpoint is None else pdf[pdf.endpoint == r.endpoint]
        vals = [int(v) for v in group.response_time.dropna()]
        assert within_rank(vals, r.p95_response_time, 0.95)
        assert within_rank(vals, r.p99_response_time, 0.99)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, scale):
    base = scale_dir(scale)
    pdf = exact_values(spark, base, "service")
    for r in jobs.approx_distinct_users_per_service(spark, base).collect():
        group = pdf[pdf.service.isna()] if r.service is None else pdf[pdf.service == r.service]
        exact = group.user_id.dropna().nunique()
        assert r.request_count == len(group)
        if exact == 0:
            assert r.approx_distinct_users == 0
        else:
            assert abs(r.approx_distinct_users - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    base = scale_dir(scale)
    pdf = exact_values(spark, base, "ip")
    n = len(pdf)
    counts = pdf.ip.dropna().value_counts()
    got = {r.ip: r.estimated_count for r in jobs.approx_heavy_hitter_ips(spark, base).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * n
