"""reelscope: television and video audience analytics on Apache Spark.

The package loads channel, audience and advertising files into typed tables,
merges daily revenue corrections, decodes a stream of viewing records and
delivers it to several sinks with checkpointed recovery, turns queued stock
messages into alerts, and reports on channels, shows, viewers and revenue.
Everything runs through the public DataFrame, SQL and Structured Streaming
APIs, so Catalyst plans every job and the same code scales from a laptop to a
cluster.

Layout:

* ``functions``  column expressions (time parsing, value cleaning, CSV record
  decoding and encoding, JSON message parsing, shared measures)
* ``sources``    batch and streaming readers
* ``sinks``      writers (CSV, Parquet, warehouse tables, stream records)
* ``operators``  reusable DataFrame operators (conforming, joins, revenue
  merges, ordered per-key logic, sketches, graph and similarity jobs)
* ``plans``      the named jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
