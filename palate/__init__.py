"""Palate: text classification on Spark, from raw reviews to evaluated predictions."""

__version__ = "0.1.0"
