"""Airport traffic analytics on Spark.

The package turns a worldwide airfield catalogue, aircraft position snapshots
and flight arrivals into dimension and fact tables, metrics, data-quality
reports and dashboard extracts.  Every step is a DataFrame transformation, so
Catalyst plans it and the work spreads over the cluster.

Layout:

* ``functions`` - column expressions (great-circle distance, text and time).
* ``sources``   - reading tables, decoding landed API answers, history files
  and sinks.
* ``operators`` - reusable DataFrame operators: dedupe, staging, the spatial
  radius join, calendar windows and data checks.
* ``plans``     - the marts, metrics, reports, collectors and the full build.
* ``streaming`` - restart-safe Structured Streaming upserts.
* ``jobs``      - one entry per named query, taking ``(spark, table_root)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
