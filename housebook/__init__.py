"""Cleaning, reporting and publishing of a building register on Apache Spark."""

__version__ = "0.1.0"
