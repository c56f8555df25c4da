"""Batch analytics for coded road-accident records on Apache Spark.

The package loads accident, vehicle and casualty extracts and daily delivery
files into day-partitioned warehouse tables, joins them into one decoded fact
table, and computes exact distinct-count reports, all as Spark DataFrame plans.

Sub-packages:

* ``functions`` - Column builders (time features, keys, strict number parsing).
* ``sources``   - schemas, CSV and delivery-feed readers, code lists.
* ``operators`` - lookups (decodes), joins, distinct-count measures, data checks.
* ``plans``     - the curated fact, the reports and the load jobs.
* ``streaming`` - Structured Streaming versions of the delivery loads.
* ``warehouse`` - catalog tables: whole and per-day replacement, CSV reports.
* ``jobs``      - one function per job, taking a session and a folder of tables.
"""

__version__ = "0.1.0"
