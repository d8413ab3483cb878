"""PySpark cleaning, reporting, models and streaming tables for crawled film catalogues."""

__version__ = "0.1.0"
