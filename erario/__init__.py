"""Erário: load, clean, merge, aggregate and report monthly public spending with PySpark."""

__version__ = "0.1.0"
