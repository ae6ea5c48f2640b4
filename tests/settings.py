"""Helpers for temporarily overriding Spark session configuration."""

from contextlib import contextmanager

# Disable AQE partition coalescing so that small inputs exercise the same code paths as large ones.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@contextmanager
def changed_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
