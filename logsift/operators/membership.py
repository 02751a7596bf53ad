"""Membership indexes built from one table and probed by another.

Two indexes answer "does this key occur in the logs?" without scanning them:

* a Bloom filter over user ids: ``size`` slots, ``num_hashes`` MD5-derived
  positions per key (see ``logsift.functions.hashing``); no false negatives;
* a 256-slot bitset over the last IPv4 octet of client addresses; exact for
  octets, while different subnets share a slot.

Both are stored the same way, as a table of 64-bit words ``(word, bits)``
built with ``bit_or`` over the set positions, plus one metadata row with the
size and hash count, so a probe always uses the parameters the index was built
with. The word table has at most ``ceil(size / 64)`` rows, a bound fixed by
the parameters rather than by the data, which is what makes it safe to ship
to every task: probing reads it as one scalar-subquery map, tests each of a
candidate's positions against it and needs no shuffle or join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.columns import count_rows, exact_div, last_octet
from logsift.functions.hashing import MAX_BLOOM_SIZE, bloom_position

WORD_BITS = 64
BLOOM_SIZE = 100_000
BLOOM_HASHES = 3
OCTET_SLOTS = 256


@dataclass
class BitIndex:
    """A stored set of positions: its word table and the parameters it was built with."""

    kind: str
    size: int
    num_hashes: int
    words: DataFrame

    @property
    def index_bytes(self) -> int:
        """Size at one bit per slot."""
        return (self.size + 7) // 8


def _one_bit(position: Column) -> Column:
    bit = F.pmod(position, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def words_from_positions(positions: DataFrame, col: str = "position") -> DataFrame:
    """Pack distinct positions into 64-bit words: (word, bits)."""
    p = F.col(col)
    return (
        positions.where(p.isNotNull())
        .groupBy(exact_div(p, WORD_BITS).cast("int").alias("word"))
        .agg(F.bit_or(_one_bit(p)).alias("bits"))
    )


def positions_from_words(words: DataFrame) -> DataFrame:
    """Unpack a word table into one row per set position."""
    offsets = F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda b: F.bit_get("bits", b) == 1)
    exploded = words.select("word", F.explode(offsets).alias("offset"))
    return exploded.select((F.col("word") * WORD_BITS + F.col("offset")).cast("int").alias("position"))


def _word_map(index: BitIndex) -> Column:
    """The whole word table as one map value, evaluated once as a scalar subquery."""
    entries = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return index.words.select(F.coalesce(entries, F.create_map().cast("map<int,bigint>"))).scalar()


def _all_set(positions: list[Column], words: Column) -> Column:
    """True when every position's bit is set in the word map."""
    answer = F.lit(True)
    for p in positions:
        word = F.try_element_at(words, exact_div(p, WORD_BITS).cast("int"))
        answer = answer & F.coalesce(F.bit_get(word, F.pmod(p, F.lit(WORD_BITS)).cast("int")) == 1, F.lit(False))
    return answer


# ---------------------------------------------------------------- Bloom filter


def _check_size(size: int) -> None:
    if not 0 < size <= MAX_BLOOM_SIZE:
        raise ValueError(f"Bloom filter size must be in 1..{MAX_BLOOM_SIZE}, got {size}")


def hash_positions(key: Column, size: int, num_hashes: int) -> list[Column]:
    """A key's positions for seeds 0 .. num_hashes - 1, one expression per seed."""
    return [bloom_position(key, F.lit(s), size) for s in range(num_hashes)]


def bloom_positions(df: DataFrame, key: str = "user_id", size: int = BLOOM_SIZE, num_hashes: int = BLOOM_HASHES) -> DataFrame:
    """(key, seed, position) for every distinct non-null key and every seed."""
    _check_size(size)
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    seeds = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(num_hashes - 1))).alias("seed"))
    return seeds.select(key, "seed", bloom_position(F.col(key), F.col("seed"), size).alias("position"))


def bloom_build(df: DataFrame, key: str = "user_id", size: int = BLOOM_SIZE, num_hashes: int = BLOOM_HASHES) -> BitIndex:
    """A Bloom filter over the distinct non-null values of ``key``.

    Keys are de-duplicated first (partial aggregation absorbs hot keys), then
    each key's positions are or-ed into their words.
    """
    positions = bloom_positions(df, key, size, num_hashes)
    return BitIndex("bloom", size, num_hashes, words_from_positions(positions))


def bloom_probe(candidates: DataFrame, index: BitIndex, key: str = "user_id", out: str = "might_contain") -> DataFrame:
    """Add ``out``: true when ``key`` is non-null and all its positions are set."""
    positions = hash_positions(F.col(key), index.size, index.num_hashes)
    answer = F.col(key).isNotNull() & _all_set(positions, _word_map(index))
    return candidates.withColumn(out, F.coalesce(answer, F.lit(False)))


# ---------------------------------------------------------------- octet bitset


def octet_bitset_build(logs: DataFrame, ip: str = "ip") -> BitIndex:
    """The set of last octets (0..255) of the distinct addresses; others set nothing."""
    octets = logs.select(ip).distinct().select(last_octet(ip).alias("position"))
    return BitIndex("bitset", OCTET_SLOTS, 1, words_from_positions(octets))


def octet_bitset_probe(candidates: DataFrame, index: BitIndex, octet: str | Column = "octet", out: str = "present") -> DataFrame:
    """Add ``out``: true when the octet is in 0..255 and its slot is set; false otherwise."""
    o = F.col(octet) if isinstance(octet, str) else octet
    valid = o.isNotNull() & o.between(0, OCTET_SLOTS - 1)
    answer = valid & _all_set([o], _word_map(index))
    return candidates.withColumn(out, F.coalesce(answer, F.lit(False)))


# ---------------------------------------------------------------- storage

_META_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("num_hashes", T.IntegerType()),
        T.StructField("word_bits", T.IntegerType()),
    ]
)


def save_index(spark: SparkSession, index: BitIndex, path: str) -> BitIndex:
    """Write the index (words and metadata) under ``path`` and return it as stored."""
    index.words.write.mode("overwrite").parquet(f"{path}/words")
    meta = spark.createDataFrame([(index.kind, index.size, index.num_hashes, WORD_BITS)], _META_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> BitIndex:
    """Read a stored index; its size and hash count come from its own metadata."""
    meta = spark.read.parquet(f"{path}/meta").first()
    if meta is None or meta["word_bits"] != WORD_BITS:
        raise ValueError(f"not a stored index: {path}")
    words = spark.read.parquet(f"{path}/words")
    return BitIndex(meta["kind"], int(meta["size"]), int(meta["num_hashes"]), words)


# ---------------------------------------------------------------- comparisons


def _exact_flag(probes: DataFrame, keys: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: whether the probe's key is among ``keys`` (null never is)."""
    hits = keys.where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = probes.join(hits, on=key, how="left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def compare_user_lookups(logs: DataFrame, probes: DataFrame, index: BitIndex) -> DataFrame:
    """Per probe: the exact answer (a join to the distinct user ids) beside the Bloom answer."""
    exact = _exact_flag(probes.select("probe_id", "user_id"), logs.select("user_id"), "user_id", "exact_found")
    return bloom_probe(exact, index, "user_id", "index_found").select(
        "probe_id", "user_id", "exact_found", "index_found"
    )


def compare_ip_lookups(logs: DataFrame, probes: DataFrame, index: BitIndex) -> DataFrame:
    """Per probe: exact ip match, the probe's last octet, and the bitset answer."""
    exact = _exact_flag(probes.select("probe_id", "ip"), logs.select("ip"), "ip", "exact_found")
    with_octet = exact.withColumn("last_octet", last_octet("ip"))
    return octet_bitset_probe(with_octet, index, "last_octet", "index_found").select(
        "probe_id", "ip", "exact_found", "last_octet", "index_found"
    )


def membership_accuracy(user_cmp: DataFrame, ip_cmp: DataFrame, bloom: BitIndex, bitset: BitIndex) -> DataFrame:
    """Confusion counts and false-positive rate of each index over probes with a key."""

    def score(cmp: DataFrame, key: str, name: str, index_bytes: int) -> DataFrame:
        e, i = F.col("exact_found"), F.col("index_found")
        scored = cmp.where(F.col(key).isNotNull()).agg(
            count_rows().alias("probes"),
            F.count_if(e & i).alias("true_positive"),
            F.count_if(~e & i).alias("false_positive"),
            F.count_if(~e & ~i).alias("true_negative"),
            F.count_if(e & ~i).alias("false_negative"),
        )
        fp, tn = F.col("false_positive"), F.col("true_negative")
        return scored.select(
            F.lit(name).alias("index"),
            "*",
            F.try_divide(fp.cast("double"), fp + tn).alias("fp_rate"),
            F.lit(index_bytes).cast("long").alias("index_bytes"),
        )

    return score(user_cmp, "user_id", "bloom_user", bloom.index_bytes).unionByName(
        score(ip_cmp, "ip", "bitset_ip", bitset.index_bytes)
    )


def bloom_size_sweep(
    logs: DataFrame,
    probes: DataFrame,
    key: str = "user_id",
    exponents: range = range(8, 18),
    num_hashes: int = BLOOM_HASHES,
    target_fp_rate: float = 0.01,
) -> DataFrame:
    """Build the filter at sizes 2^k and measure its false-positive rate on absent probe keys.

    All sizes are built in one pass: every distinct key is hashed for every
    size and seed. The set positions of all sizes together are at most the sum
    of the sizes, a bound fixed by the parameters, so they are broadcast to the
    probe side. ``meets_target`` marks the smallest size whose rate is at most
    ``target_fp_rate``.
    """
    sizes = [2**k for k in exponents]
    for s in sizes:
        _check_size(s)
    size_col = F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size")
    seed_col = F.explode(F.sequence(F.lit(0), F.lit(num_hashes - 1))).alias("seed")

    def positions(df: DataFrame, carry: list[str]) -> DataFrame:
        with_size = df.select(*carry, key, size_col)
        with_seed = with_size.select(*carry, key, "size", seed_col)
        return with_seed.select(*carry, "size", bloom_position(F.col(key), F.col("seed"), F.col("size")).alias("position"))

    keys = logs.select(key).where(F.col(key).isNotNull()).distinct()
    filled = positions(keys, []).distinct()
    bits_set = filled.groupBy("size").agg(count_rows().cast("int").alias("bits_set"))

    absent = probes.where(F.col(key).isNotNull()).select("probe_id", key).join(keys, on=key, how="left_anti")
    n_absent = absent.select(count_rows()).scalar()
    hits = positions(absent, ["probe_id"]).join(
        F.broadcast(filled.withColumn("_set", F.lit(True))), on=["size", "position"], how="left"
    )
    per_probe = hits.groupBy("probe_id", "size").agg(F.count_if(F.col("_set").isNotNull()).alias("_hits"))
    fps = per_probe.groupBy("size").agg(F.count_if(F.col("_hits") == num_hashes).alias("false_positive"))

    all_sizes = keys.sparkSession.createDataFrame([(s,) for s in sizes], "size int")
    table = (
        all_sizes.join(bits_set, on="size", how="left")
        .join(fps, on="size", how="left")
        .select(
            F.col("size").cast("int").alias("size"),
            F.coalesce("bits_set", F.lit(0)).cast("int").alias("bits_set"),
            F.coalesce("false_positive", F.lit(0)).cast("long").alias("false_positive"),
        )
        .withColumn("fp_rate", F.try_divide(F.col("false_positive").cast("double"), n_absent))
    )
    first_ok = table.where(F.col("fp_rate") <= target_fp_rate).select(F.min("size")).scalar()
    return table.withColumn("meets_target", F.coalesce(F.col("size") == first_ok, F.lit(False)))


# ---------------------------------------------------------------- DuckDB statements


def _sql_position(key: str, seed: str, size: int) -> str:
    """The MD5-mod position in DuckDB SQL, folded 32 bits at a time like ``digest_mod``."""
    h = f"md5(CAST({key} AS VARCHAR) || '_' || CAST({seed} AS VARCHAR))"
    acc = "0"
    for i in range(4):
        chunk = f"CAST('0x' || substr({h}, {8 * i + 1}, 8) AS BIGINT)"
        acc = f"(({acc}) * 4294967296 + {chunk}) % {size}"
    return f"CAST({acc} AS INTEGER)"


_SQL_USER_POSITIONS = f"""
  SELECT user_id, CAST(seed AS INTEGER) AS seed, {_sql_position("user_id", "seed", BLOOM_SIZE)} AS position
  FROM (SELECT DISTINCT user_id FROM request_log WHERE user_id IS NOT NULL) k, range(0, {BLOOM_HASHES}) s(seed)"""

BLOOM_POSITIONS_SQL = _SQL_USER_POSITIONS

BLOOM_BUILD_SQL = f"SELECT DISTINCT position FROM ({_SQL_USER_POSITIONS}) p"

_SQL_PROBE_BLOOM = f"""
  SELECT p.probe_id, count(*) FILTER (WHERE f.position IS NOT NULL) = {BLOOM_HASHES} AS hit
  FROM (SELECT probe_id, {_sql_position("user_id", "seed", BLOOM_SIZE)} AS position
        FROM probe_keys, range(0, {BLOOM_HASHES}) s(seed) WHERE user_id IS NOT NULL) p
  LEFT JOIN ({BLOOM_BUILD_SQL}) f ON p.position = f.position
  GROUP BY p.probe_id"""

BLOOM_PROBE_SQL = f"""
SELECT k.probe_id, k.user_id, coalesce(b.hit, false) AS might_contain
FROM probe_keys k LEFT JOIN ({_SQL_PROBE_BLOOM}) b ON k.probe_id = b.probe_id
"""

_SQL_LAST_OCTET_OF = (
    "CASE WHEN contains({ip}, '.') AND regexp_full_match(split_part({ip}, '.', -1), '[0-9]{{1,3}}') "
    "AND CAST(split_part({ip}, '.', -1) AS INTEGER) <= 255 THEN CAST(split_part({ip}, '.', -1) AS INTEGER) END"
)

OCTET_BITSET_BUILD_SQL = f"""
SELECT DISTINCT {_SQL_LAST_OCTET_OF.format(ip="ip")} AS octet FROM request_log
WHERE {_SQL_LAST_OCTET_OF.format(ip="ip")} IS NOT NULL
"""

OCTET_BITSET_PROBE_SQL = f"""
SELECT probe_id, octet, coalesce(octet IN ({OCTET_BITSET_BUILD_SQL}), false) AS present FROM probe_keys
"""

COMPARE_USER_LOOKUPS_SQL = f"""
SELECT k.probe_id, k.user_id,
       coalesce(k.user_id IN (SELECT user_id FROM request_log WHERE user_id IS NOT NULL), false) AS exact_found,
       coalesce(b.hit, false) AS index_found
FROM probe_keys k LEFT JOIN ({_SQL_PROBE_BLOOM}) b ON k.probe_id = b.probe_id
"""

COMPARE_IP_LOOKUPS_SQL = f"""
SELECT probe_id, ip,
       coalesce(ip IN (SELECT ip FROM request_log WHERE ip IS NOT NULL), false) AS exact_found,
       {_SQL_LAST_OCTET_OF.format(ip="ip")} AS last_octet,
       coalesce({_SQL_LAST_OCTET_OF.format(ip="ip")} IN ({OCTET_BITSET_BUILD_SQL}), false) AS index_found
FROM probe_keys
"""

MEMBERSHIP_ACCURACY_SQL = f"""
WITH u AS ({COMPARE_USER_LOOKUPS_SQL}), i AS ({COMPARE_IP_LOOKUPS_SQL}),
scored AS (
  SELECT 'bloom_user' AS "index", exact_found AS e, index_found AS f, {(BLOOM_SIZE + 7) // 8} AS b FROM u WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'bitset_ip', exact_found, index_found, {OCTET_SLOTS // 8} FROM i WHERE ip IS NOT NULL)
SELECT "index", count(*) AS probes,
       count(*) FILTER (WHERE e AND f) AS true_positive,
       count(*) FILTER (WHERE NOT e AND f) AS false_positive,
       count(*) FILTER (WHERE NOT e AND NOT f) AS true_negative,
       count(*) FILTER (WHERE e AND NOT f) AS false_negative,
       (count(*) FILTER (WHERE NOT e AND f))::DOUBLE / nullif(count(*) FILTER (WHERE NOT e), 0) AS fp_rate,
       CAST(max(b) AS BIGINT) AS index_bytes
FROM scored GROUP BY "index"
"""
