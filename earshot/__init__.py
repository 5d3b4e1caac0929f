"""Support-call analytics on Spark: ingest, label, aggregate, refresh and query."""

__version__ = "0.1.0"
