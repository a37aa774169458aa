"""Text analytics, keyed message streams and property graphs on Apache Spark."""

__version__ = "0.1.0"
