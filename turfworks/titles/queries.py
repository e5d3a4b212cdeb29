"""Title queries over a folder of exported tables. Models are saved to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.plans.scratch import create_scratch_folder
from turfworks.plans.shaping import spread
from turfworks.sources.store import create_scratch_store
from turfworks.sources.tables import read_table, stream_table


def _read_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_titles")
