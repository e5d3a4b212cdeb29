"""Helpers for tuning parallelism and avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def get_partition_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count, so AQE does not coalesce highly compressible partitions."""
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, as its few splits may contain even fewer row groups.

    Streams and scans with more splits than cores are returned unchanged to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if a downstream filter references it.

    Predicate pushdown through a projection duplicates the expression in the filter. Wrapping it in
    a generator prevents this, because Spark cannot push a filter below a generator it depends on.
    """
    return df.withColumn(name, explode(array(expr)))
