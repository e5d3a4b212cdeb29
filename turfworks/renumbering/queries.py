"""Renumbering queries over a folder of exported tables. Jobs run against a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.renumbering.jobs import propose_names, rename_territories
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table


def territory_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """Return unique, consecutively numbered names for the territories of misnamed districts."""
    return propose_names(
        read_table(spark, folder, "territories"), create_scratch_run(spark)
    )


def renumbering_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Return every territory's name after renumbering, flagging any remaining duplicates."""
    return rename_territories(
        read_table(spark, folder, "territories"), create_scratch_run(spark)
    )
