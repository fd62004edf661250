"""Trend, topic and sentiment analytics for short social-media posts, on Spark."""

__version__ = "0.1.0"
