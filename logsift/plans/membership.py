"""Membership jobs: build the user Bloom filter and the octet bitset from the logs,
store them as reusable indexes, probe them, and compare them with exact scans.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import membership as mb
from logsift.operators.reports import ip_suffix_count
from logsift.session import use_utc, work_dir
from logsift.sources.tables import read_named, read_request_log


def _logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_request_log(spark, base)


def _probes(spark: SparkSession, base: str) -> DataFrame:
    return read_named(spark, base, "probe_keys")


def stored_bloom(spark: SparkSession, logs: DataFrame, size: int = mb.BLOOM_SIZE, num_hashes: int = mb.BLOOM_HASHES) -> mb.BitIndex:
    """Build the user-id Bloom filter and store it below the shared work folder."""
    return mb.save_index(spark, mb.bloom_build(logs, "user_id", size, num_hashes), work_dir(spark, "bloom_user"))


def stored_bitset(spark: SparkSession, logs: DataFrame) -> mb.BitIndex:
    """Build the last-octet bitset and store it below the shared work folder."""
    return mb.save_index(spark, mb.octet_bitset_build(logs), work_dir(spark, "bitset_ip"))


def bloom_positions(spark: SparkSession, base: str) -> DataFrame:
    """Filter positions of every distinct user id for seeds 0, 1 and 2."""
    return mb.bloom_positions(_logs(spark, base))


def bloom_build(spark: SparkSession, base: str) -> DataFrame:
    """The stored filter's set positions."""
    index = stored_bloom(spark, _logs(spark, base))
    return mb.positions_from_words(index.words)


def bloom_probe(spark: SparkSession, base: str) -> DataFrame:
    """The stored user filter's answer for every probe key."""
    index = stored_bloom(spark, _logs(spark, base))
    return mb.bloom_probe(_probes(spark, base).select("probe_id", "user_id"), index)


def octet_bitset_build(spark: SparkSession, base: str) -> DataFrame:
    """The octets set in the stored last-octet bitset."""
    index = stored_bitset(spark, _logs(spark, base))
    return mb.positions_from_words(index.words).select(F.col("position").alias("octet"))


def octet_bitset_probe(spark: SparkSession, base: str) -> DataFrame:
    """The stored bitset's answer for every probe octet."""
    index = stored_bitset(spark, _logs(spark, base))
    return mb.octet_bitset_probe(_probes(spark, base).select("probe_id", "octet"), index)


def compare_user_lookups(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base)
    return mb.compare_user_lookups(logs, _probes(spark, base), stored_bloom(spark, logs))


def compare_ip_lookups(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base)
    return mb.compare_ip_lookups(logs, _probes(spark, base), stored_bitset(spark, logs))


def membership_accuracy(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base)
    probes = _probes(spark, base)
    bloom, bitset = stored_bloom(spark, logs), stored_bitset(spark, logs)
    return mb.membership_accuracy(
        mb.compare_user_lookups(logs, probes, bloom), mb.compare_ip_lookups(logs, probes, bitset), bloom, bitset
    )


def bloom_size_sweep(spark: SparkSession, base: str) -> DataFrame:
    return mb.bloom_size_sweep(_logs(spark, base), _probes(spark, base))


def membership_lookup(spark: SparkSession, logs: DataFrame, user: int = 42, octet: int = 100) -> tuple[DataFrame, dict[str, float]]:
    """Answer "is ``user`` in the logs?" and "does last octet ``octet`` occur?" by scan and by index.

    Scan, index build and probe are separate Spark jobs, timed separately; the
    timings are returned beside the answers.
    """
    timings: dict[str, float] = {}

    def timed(name: str, fn):
        start = time.perf_counter()
        value = fn()
        timings[name] = time.perf_counter() - start
        return value

    user_scan = timed("user_scan", lambda: logs.where(F.col("user_id") == user).agg(F.count(F.lit(1))).first()[0])
    ip_scan = timed("ip_scan", lambda: ip_suffix_count(logs, octet).first()["match_count"])
    bloom = timed("bloom_build", lambda: stored_bloom(spark, logs))
    bitset = timed("bitset_build", lambda: stored_bitset(spark, logs))
    probe = spark.createDataFrame([(user, octet)], "user_id bigint, octet int")
    answers = timed(
        "probe",
        lambda: mb.octet_bitset_probe(mb.bloom_probe(probe, bloom), bitset).first(),
    )
    rows = [
        ("user_id", str(user), user_scan > 0, int(user_scan), bool(answers["might_contain"])),
        ("ip_octet", str(octet), ip_scan > 0, int(ip_scan), bool(answers["present"])),
    ]
    schema = "lookup string, probe string, scan_found boolean, scan_count bigint, index_answer boolean"
    return spark.createDataFrame(rows, schema), timings


def membership_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """User 42 and last octet 100, answered by scan and by the stored indexes."""
    result, _ = membership_lookup(spark, _logs(spark, base))
    return result
