"""Tillhouse: feeds, operational tables, a dimensional warehouse and reports for a web shop, on PySpark."""

__version__ = "0.1.0"
