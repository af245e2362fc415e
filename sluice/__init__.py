"""sluice: keyed stream and table analytics on Spark.

Plain functions that take and return DataFrames: running aggregates in
arrival order, event-time and wall-clock windows, watermark-style late-data
handling, window and interval joins, test-step pairing, change-feed
enrichment, and topic, file and JDBC input and output.
"""

__version__ = "0.1.0"
