"""Spark-native analytics for retail sales and public-spending commitments.

The package reads the raw Parquet tables of two source areas (sales invoices and
budget commitments with JSON text columns), answers reports over them with
built-in DataFrame operations, and loads a star-schema data mart with stable
surrogate keys, audits and an atomic publish step.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
