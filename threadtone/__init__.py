"""Sentiment analytics for forum comments, on Apache Spark."""

__version__ = "0.1.0"
