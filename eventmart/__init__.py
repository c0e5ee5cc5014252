"""Incident analytics on PySpark: from raw records to a store, marts, arrest models and dashboards."""

__version__ = "0.1.0"
