"""Water-network ledger analytics on Apache Spark.

Operators over hourly pump and household meter readings: daily water
balance, loss grading, night-flow leak detection, demand ranking, an
isolation-forest anomaly detector, report tables, feed loading and merging,
data-quality checks and a Structured Streaming ingest.
"""

__version__ = "0.1.0"
