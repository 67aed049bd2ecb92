"""Geolocated sales analytics on Spark.

Orders of bottled water land as JSON files; this package deduplicates them,
places each delivery point in a district and neighborhood polygon, and builds
customer, employee, operations, data-quality and demand-forecast tables. Every
job is a Spark DataFrame plan: Python only decodes zone geometry (a small,
fixed-size table) and drives Spark ML estimators.

Layout:

* ``sources``   - readers for the order log, landing files and master tables.
* ``functions`` - column expressions (time parsing, id matching, rounding, WKB).
* ``operators`` - reusable relational building blocks (dedup, spatial join, ...).
* ``plans``     - the data products, as DataFrame -> DataFrame functions and
                  runnable jobs that read a tables folder and write results.
* ``streaming`` - Structured Streaming versions of ingest, enrich and reports.
"""

__version__ = "0.1.0"
