"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Time buckets are computed from epoch microseconds, which makes
them UTC by construction and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 instant: date, T or space, time, 0 to 6 fraction digits, and an
# optional Z or numeric offset (no offset means UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"

# A canonical dotted IPv4 address: four decimal parts from 0 to 255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC; null for null."""
    micros = F.unix_micros(col_of(ts))
    within_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return exact_div(within_day, MICROS_PER_HOUR).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC; null for null."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(exact_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC clock hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def parse_instant(text: str | Column) -> Column:
    """Parse ISO-8601 text into an instant; any other text gives null.

    Text without an offset is read as UTC, whatever the session time zone.
    """
    t = col_of(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def is_level(level: str | Column, name: str) -> Column:
    """True when the level is exactly ``name`` (case and spaces matter); never null."""
    return F.coalesce(col_of(level) == F.lit(name), F.lit(False))


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_errors(level: str | Column = "level") -> Column:
    """Rows whose level is exactly ERROR."""
    return F.count_if(col_of(level) == F.lit("ERROR"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as a double; null when whole is 0 or null."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole)) * F.lit(100.0)


def last_octet(ip: str | Column) -> Column:
    """The text after the last dot of an address when it is a decimal 0..255.

    Digits only: no sign, no spaces. Null for null, for text without a dot and
    for anything that is not such a number (``x``, ``300``, ``-1``, IPv6 text).
    """
    c = col_of(ip)
    tail = F.substring_index(c, ".", -1)
    value = F.when(c.contains(".") & tail.rlike(r"^[0-9]{1,3}\z"), tail.cast("int"))
    return F.when(value <= 255, value)


def is_ipv4(ip: str | Column) -> Column:
    """True when the text is four dot-separated decimal parts each 0..255."""
    return F.coalesce(col_of(ip).rlike(IPV4), F.lit(False))


def exact_div(value: Column, divisor: int) -> Column:
    """floor(value / divisor) for integral columns, without rounding error."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def ceil_rank(n: Column, pct: int) -> Column:
    """ceil(pct / 100 * n) in exact integer arithmetic: the 1-based rank of a percentile."""
    return exact_div(n * F.lit(pct) + F.lit(99), 100)
