"""Heartbeat monitoring on Apache Spark: detect silent senders, store events and alerts, and page on-call."""

__version__ = "0.1.0"
