"""Curate bioactivity measurements into machine-learning datasets on Apache Spark."""

__version__ = "0.1.0"
