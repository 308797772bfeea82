"""kilowatch: metered time-series ingestion, versioning and monitoring on Apache Spark.

The library turns wide feed records and archived history sheets into a long revision log,
stores a new version of a reading only when its value changes, serves latest-value and
filtered views, scores anomalies against a weekday and time-of-day baseline and audits
daily coverage and data quality, in batch and with Structured Streaming.

Every operator is a function from DataFrames to DataFrames; job entry points in
``kilowatch.plans.jobs`` read the tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
