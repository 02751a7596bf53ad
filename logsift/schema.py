"""Schemas of the log record, the landed JSON lines and the serving cells."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a log record, in storage order.
LOG_FIELDS = [
    "timestamp",
    "service",
    "endpoint",
    "level",
    "user_id",
    "ip",
    "region",
    "response_time",
    "status_code",
    "error_code",
    "message",
    "warn_detail",
]

# Typed fact table. warn_detail keeps the JSON text of its value (an array of
# phrases, or whatever the producer wrote); see ``parse_warn_detail`` for the list form.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("response_time", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("warn_detail", T.StringType()),
    ]
)

# The same record as it appears in a JSON line: the timestamp is text that is
# parsed separately, so malformed values become null instead of failing.
RAW_JSON_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType)
        for f in LOG_SCHEMA.fields
    ]
)

# One physical line of a landed log file.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One version of one cell of a serving table.
CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value"]
CELL_KEY = ["table_name", "row_key", "family", "qualifier"]

CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS])
