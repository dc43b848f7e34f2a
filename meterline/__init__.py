"""meterline: batch ELT and analytics for taxi-trip feeds, written as Spark DataFrame jobs.

Subpackages:

- ``sources``   readers: Parquet, CSV (inferred, pinned, drifting), JDBC, paged JSON APIs, month ranges
- ``functions`` column expressions: casts, keys, durations, code mappings
- ``operators`` generic transforms, stored-table writers (merge, window replace) and data-quality checks
- ``plans``     the warehouse and interval jobs built from the pieces above
- ``streaming`` landing-table streams that keep clean trips and the daily report current
"""

__version__ = "0.1.0"
