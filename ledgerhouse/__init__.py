"""A retail-banking warehouse on Spark: load exports, maintain fact tables, and publish marts and reports."""

__version__ = "0.1.0"
