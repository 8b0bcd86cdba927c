"""Market tick analytics on Apache Spark, in batch and streaming."""

__version__ = "0.1.0"
