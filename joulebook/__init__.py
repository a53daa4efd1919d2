"""Cleaning, profiling and modelling of yearly building energy filings on Apache Spark."""

__version__ = "0.1.0"
