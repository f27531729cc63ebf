"""Cross-selling analytics for retail baskets on Apache Spark."""

__version__ = "0.1.0"
