"""A real-time retail warehouse on Spark that builds fact and summary tables from CDC streams and app logs."""

__version__ = "0.1.0"
