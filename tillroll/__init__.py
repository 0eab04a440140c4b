"""Spark-native analytics for retail invoices and restaurant orders.

The package is organised by role:

* ``sources``   -- declared schemas, typed Parquet and CSV readers and writers.
* ``functions`` -- column expressions for exact money, ratios, calendar parts and text matching.
* ``operators`` -- reusable DataFrame operators (data checks, summaries, extremes, shares,
  running totals, the order-line snowflake join).
* ``plans``     -- the ready-made analyses over invoice tables and over order/line/menu tables.
* ``streaming`` -- Structured Streaming ingest and continuously maintained totals.
* ``jobs``      -- one callable per analysis taking ``(spark, data_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
