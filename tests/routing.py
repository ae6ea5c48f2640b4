"""Test helper for measuring the shuffle size of routed sweeps."""

from pyspark import RDD

from modelyard.plans.exchange import _RoutedExchange
from modelyard.plans.passes import serialize


def record_sweep_bytes(spark, monkeypatch):
    """Return a list that records the total serialized message bytes of each subsequent routed sweep."""
    sweep_bytes = []
    shuffled_bytes = spark.sparkContext.accumulator(0)

    def record_message_size(message):
        shuffled_bytes.add(len(serialize(message)))
        return message

    def instrumented_sweep(
        *args, sweep=_RoutedExchange.sweep, partition_by=RDD.partitionBy
    ):
        with monkeypatch.context() as patch:
            patch.setattr(
                RDD,
                "partitionBy",
                lambda rdd, *partition_args: partition_by(
                    rdd.map(record_message_size), *partition_args
                ),
            )
            summaries = sweep(*args)
        sweep_bytes.append(shuffled_bytes.value - sum(sweep_bytes))
        return summaries

    monkeypatch.setattr(_RoutedExchange, "sweep", instrumented_sweep)
    return sweep_bytes
