"""Spark jobs for machine learning: data preparation, training, tuning, scoring, explainability and monitoring."""

__version__ = "0.1.0"
