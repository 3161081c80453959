"""Flight-board ingest, delay analytics and departure-delay prediction on Apache Spark."""

__version__ = "0.1.0"
