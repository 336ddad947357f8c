"""Spark sales reporting pipelines for a consumer goods manufacturer, from raw files to published tables."""

__version__ = "0.1.0"
