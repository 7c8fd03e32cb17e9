"""Data warehouse ETL on Spark: a calendar dimension, JSON ingestion and audited incremental loads."""

__version__ = "0.1.0"
