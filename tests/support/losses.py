"""Helpers for simulating executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks. Only files in the shared directory remain."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def losing_executor_state(spark: SparkSession, first_pause: float) -> Iterator[None]:
    """Simulate repeated executor loss while the block runs, with exponential backoff so that any job can finish."""
    stop_event = threading.Event()

    def inject_failures() -> None:
        delay = first_pause
        while not stop_event.wait(delay):
            simulate_executor_loss(spark)
            delay *= 1.02

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
