"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss and give the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from turfworks.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits or, outside a scope, when the application ends.
    """
    return files.create_temp_folder(
        spark, _scope_folder.get() or _get_scratch_root(spark), f"turfworks-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Their tables must not be read afterwards."""
    with files.staging(spark, _get_scratch_root(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def memoise[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a function that lazily evaluates ``compute`` once and caches the result.

    It runs in the context captured here, so its scratch folders outlive the first caller's scope.
    """
    context = copy_context()
    return cache(lambda: context.run(compute))


def materialise(df: DataFrame, read_schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage, using its own schema by default."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.parquet(folder, mode="append")
    return spark.read.schema(read_schema or df.schema).parquet(folder)


def materialise_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialise` and also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialised = materialise(df.observe(observation, metric.alias("measure")))
    return materialised, observation.get["measure"]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turfworks-"))
    return sc.getCheckpointDir()
