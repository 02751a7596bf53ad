"""Bloom filter and octet bitset: hash vectors, brute force, DuckDB statements, no false negatives."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from logsift.operators import membership as mb
from logsift.plans import membership as jobs
from logsift.session import work_dir
from tests.conftest import assert_matches_sql, duck, scale_dir


def brute_position(key: int, seed: int, size: int) -> int:
    return int(hashlib.md5(f"{key}_{seed}".encode()).hexdigest(), 16) % size


def test_known_positions_of_key_42(spark):
    # Made-up user ids for the test.
    df = spark.createDataFrame([(42,), (None,), (42,)], "user_id long")
    got = {r.seed: r.position for r in mb.bloom_positions(df).collect()}
    assert got == {0: 95683, 1: 78639, 2: 2879}


@pytest.mark.parametrize("size", [1, 7, 256, 512, 100_000, 2**31 - 1])
def test_positions_match_big_integer_arithmetic(spark, size):
    keys = [0, 1, 7, 42, 999, 90001, 2**40, -5]
    df = spark.createDataFrame([(k,) for k in keys], "user_id long")
    got = {(r.user_id, r.seed): r.position for r in mb.bloom_positions(df, size=size, num_hashes=4).collect()}
    assert got == {(k, s): brute_position(k, s, size) for k in keys for s in range(4)}


def test_bloom_has_no_false_negatives_and_round_trips(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    index = mb.save_index(spark, mb.bloom_build(logs, size=512), work_dir(spark, "test_bloom"))
    assert (index.size, index.num_hashes) == (512, 3)
    probed = mb.bloom_probe(logs.select("user_id").distinct(), index)
    assert probed.where(F.col("user_id").isNotNull() & ~F.col("might_contain")).count() == 0
    assert probed.where(F.col("user_id").isNull() & F.col("might_contain")).count() == 0


def test_bitset_probe_edges(spark, sf0001):
    # Made-up addresses and probes for the test, including malformed ones.
    logs = spark.createDataFrame(
        [("10.0.0.100",), ("192.168.1.100",), ("1.2.3.x",), ("1.2.3.256",), (None,), ("10.41.2.0",), ("::1",)],
        "ip string",
    )
    index = mb.octet_bitset_build(logs)
    assert sorted(r.position for r in mb.positions_from_words(index.words).collect()) == [0, 100]
    probes = spark.createDataFrame([(1, 100), (2, -1), (3, 256), (4, None), (5, 0), (6, 255)], "probe_id long, octet int")
    got = {r.probe_id: r.present for r in mb.octet_bitset_probe(probes, index).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}


def test_empty_index_answers_false(spark):
    empty = spark.createDataFrame([], "user_id long, ip string")
    probes = spark.createDataFrame([(1, 42)], "probe_id long, user_id long")
    assert mb.bloom_probe(probes, mb.bloom_build(empty)).first().might_contain is False


CASES = [
    (jobs.bloom_positions, mb.BLOOM_POSITIONS_SQL),
    (jobs.bloom_build, mb.BLOOM_BUILD_SQL),
    (jobs.bloom_probe, mb.BLOOM_PROBE_SQL),
    (jobs.octet_bitset_build, mb.OCTET_BITSET_BUILD_SQL),
    (jobs.octet_bitset_probe, mb.OCTET_BITSET_PROBE_SQL),
    (jobs.compare_user_lookups, mb.COMPARE_USER_LOOKUPS_SQL),
    (jobs.compare_ip_lookups, mb.COMPARE_IP_LOOKUPS_SQL),
    (jobs.membership_accuracy, mb.MEMBERSHIP_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_membership_jobs_match_sql(spark, scale, job, sql):
    base = scale_dir(scale)
    assert_matches_sql(job(spark, base), duck(base), sql)


def test_size_sweep_against_brute_force(spark, sf001):
    sweep = {r.size: r for r in jobs.bloom_size_sweep(spark, sf001).collect()}
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    users = {r.user_id for r in logs.select("user_id").distinct().collect() if r.user_id is not None}
    probes = spark.read.parquet(f"{sf001}/probe_keys.parquet").collect()
    absent = [p.user_id for p in probes if p.user_id is not None and p.user_id not in users]
    first_ok = None
    for k in range(8, 18):
        size = 2**k
        filled = {brute_position(u, s, size) for u in users for s in range(3)}
        fp = sum(all(brute_position(a, s, size) in filled for s in range(3)) for a in absent)
        row = sweep[size]
        assert (row.bits_set, row.false_positive) == (len(filled), fp)
        assert row.fp_rate == pytest.approx(fp / len(absent))
        if first_ok is None and fp / len(absent) <= 0.01:
            first_ok = size
    assert [s for s, r in sweep.items() if r.meets_target] == ([first_ok] if first_ok else [])


def test_lookup_job_answers(spark, sf001):
    result, timings = jobs.membership_lookup(spark, spark.read.parquet(f"{sf001}/request_log.parquet"))
    rows = {r.lookup: r for r in result.collect()}
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    n42 = logs.where("user_id = 42").count()
    assert (rows["user_id"].scan_count, rows["user_id"].scan_found) == (n42, n42 > 0)
    assert rows["user_id"].index_answer or n42 == 0
    assert rows["ip_octet"].scan_count == logs.where(F.col("ip").endswith(".100")).count()
    assert set(timings) == {"user_scan", "ip_scan", "bloom_build", "bitset_build", "probe"}
