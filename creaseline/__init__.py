"""Ball-by-ball cricket analytics on Spark: from match documents to published statistics."""

__version__ = "0.2.0"
