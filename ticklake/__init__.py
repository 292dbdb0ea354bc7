"""Market tick analytics on Spark.

Batch and Structured Streaming jobs for tick data: quote enrichment, event-time
VWAP bars, price and volume spike alerts, a date-partitioned JSON landing zone and
curated Parquet tables that Spark SQL can query by name.
"""

__version__ = "0.1.0"
