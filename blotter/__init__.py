"""Blotter: Spark jobs that transform raw police use-of-force reports into a star schema and dashboard metrics."""

__version__ = "0.1.0"
