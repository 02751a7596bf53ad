"""logsift: request-log analytics as composable Spark DataFrame jobs.

The package turns landed JSON-lines request logs into a typed fact table and
computes the standard operational reports over it (endpoint latency, service
error rates, regional and hourly traffic, busiest users and addresses), builds
and probes membership indexes (Bloom filter, last-octet bitset), publishes
reports as key-value serving cells, and runs the same logic continuously with
Structured Streaming.

Layout:

* ``logsift.schema``      the log record and landed-line schemas
* ``logsift.functions``   column expressions (time buckets, octets, hashing, cell text)
* ``logsift.sources``     table readers, the JSON-lines parser, format writers
* ``logsift.operators``   DataFrame -> DataFrame operators (reports, indexes, cells, models)
* ``logsift.plans``       end-to-end jobs that read tables from a folder and run operators
* ``logsift.streaming``   Structured Streaming versions of ingest and windowed reports
"""

__version__ = "0.1.0"
