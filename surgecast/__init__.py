"""Spark pipelines that turn storm tracks, refinery exposure and fuel prices into a BUY/WAIT signal."""

__version__ = "0.1.0"
