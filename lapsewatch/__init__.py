"""Medication adherence analytics on Apache Spark: measures, features, risk models, monitoring."""

__version__ = "0.1.0"
