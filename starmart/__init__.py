"""Spark jobs for dimensional warehousing and OLAP on a shop's sales database."""

__version__ = "0.1.0"
