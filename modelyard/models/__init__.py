"""Distributed model fitting. Every ``fit_*`` function returns a ``pyspark.ml`` model that can be saved and chained."""
