"""Spark jobs that clean food-product records, predict their processing class and monitor it."""

__version__ = "0.1.0"
