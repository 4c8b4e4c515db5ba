"""Content-based film recommendations and catalog maintenance on Apache Spark."""

__version__ = "0.1.0"
