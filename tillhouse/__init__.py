"""A retail sales warehouse on Spark that builds a star schema and reports from raw point-of-sale data."""

__version__ = "0.1.0"
