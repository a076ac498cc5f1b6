"""pulsebay: ingest and analysis of shop, sensor, mobile and aircraft events on Spark.

Layout:

- ``functions``  column expressions (time parsing, JSON checks, money, geo, text)
- ``sources``    declared schemas, table and topic readers, file and topic sinks
- ``operators``  DataFrame -> DataFrame analytics and ingest transforms
- ``streaming``  Structured Streaming ingest jobs and running counters
- ``plans``      runnable jobs ``(spark, root) -> DataFrame`` over a folder of tables
"""

__version__ = "0.1.0"
