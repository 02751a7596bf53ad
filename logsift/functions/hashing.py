"""Hash positions for the Bloom filter, as Spark expressions.

For key ``k`` and seed ``s`` the position is the MD5 digest of the UTF-8 text
``"<k>_<s>"`` read as an unsigned big-endian 128-bit integer, modulo the filter
size. Spark has no 128-bit integer, so the digest is folded 32 bits at a time:
``r = (r * 2^32 + chunk) mod size``. With ``size < 2^31`` every intermediate
value fits in a signed 64-bit long, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4_294_967_296
MAX_BLOOM_SIZE = 2**31 - 1


def digest_mod(text: Column, size: int | Column) -> Column:
    """The MD5 of ``text`` as a 128-bit unsigned integer, modulo ``size``."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(_TWO_POW_32) + chunk, size_col.cast("long"))
    return acc.cast("int")


def bloom_position(key: Column, seed: Column, size: int | Column) -> Column:
    """Position of ``key`` (rendered in decimal) under hash ``seed`` in a filter of ``size`` slots."""
    text = F.concat(key.cast("string"), F.lit("_"), seed.cast("string"))
    return digest_mod(text, size)
