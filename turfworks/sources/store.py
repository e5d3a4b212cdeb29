"""Versioned storage for job output: snapshot tables, logs and quarantined records.

Each table is a sequence of Parquet folders, ``<table>/<version>-<run label>``, one per run that wrote it.
Snapshot tables are read from the latest version and logs from all versions. Each version is immutable
and committed by an atomic rename, so a retried run skips completed writes and performs only the rest.
A store supports only one writing job at a time.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from turfworks.functions.clock import STAMP_STRFTIME
from turfworks.plans.scratch import create_scratch_folder
from turfworks.plans.shaping import run_concurrently
from turfworks.sources import files


@dataclass(frozen=True)
class TableStore:
    """Versioned tables under a root folder. Requires a file system with atomic folder renames."""

    spark: SparkSession
    root: str

    def run(self, job_name: str, run_time: datetime | None = None) -> "Run":
        """Create a job run at a UTC time (default: now). Reusing a job name and time resumes that run."""
        run_time = run_time or datetime.now(UTC)
        if run_time.tzinfo:
            run_time = run_time.astimezone(UTC).replace(tzinfo=None)
        fraction = f".{run_time.microsecond:06d}" if run_time.microsecond else ""
        return Run(
            self, f"{job_name}_{run_time.strftime(STAMP_STRFTIME)}{fraction}", run_time
        )

    def entries(self, table: str) -> dict[str, str]:
        """Return a table's version folders keyed by run label, oldest first."""
        names = files.list_visible_names(self.spark, f"{self.root}/{table}")
        return {name.partition("-")[2]: f"{self.root}/{table}/{name}" for name in names}

    def latest(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read the latest version of a snapshot table, or return ``default`` if it was never written."""
        return self.read(list(self.entries(table).values())[-1:], default)

    def history(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read the rows appended to a log by all runs, or return ``default`` if it was never written."""
        return self.read(list(self.entries(table).values()), default)

    def read(
        self, folders: list[str], default: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the given version folders, or return ``default`` if the list is empty."""
        return self.spark.read.parquet(*folders) if folders else default


@dataclass(frozen=True)
class Run:
    """A single job run or streaming micro-batch. Writes each table at most once."""

    store: TableStore
    label: str
    time: datetime

    def moment(self) -> Column:
        """Return the run time as a ``timestamp_ntz`` literal."""
        return lit(self.time.isoformat()).cast("timestamp_ntz")

    def before(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read a snapshot table as of the start of this run; ``default`` seeds a new store."""
        return self.store.read(self._earlier(table)[-1:], default)

    def history_before(self, table: str) -> DataFrame | None:
        """Read the rows appended to a log by earlier runs, or return ``None`` if none wrote to it."""
        return self.store.read(self._earlier(table))

    def written(self, table: str) -> DataFrame | None:
        """Read the table version committed by a previous attempt of this run, if any."""
        folder = self.store.entries(table).get(self.label)
        return self.store.read([folder] if folder else [])

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write this run's version of a table unless already committed, and return the stored data."""
        spark = self.store.spark
        folder, committed = self._folder(table)
        if not committed:
            with files.staging(spark, self.store.root) as staging_path:
                df.write.parquet(staging_path)
                files.publish(spark, staging_path, folder)
        return spark.read.schema(df.schema).parquet(folder)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently using :meth:`write`."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.store.spark, *writes), strict=True)
        )

    def write_apart(
        self, table: str, df: DataFrame, is_valid: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Write ``<table>_accepted`` and ``<table>_rejected``, split on ``is_valid``, in one pass and return both."""
        spark = self.store.spark
        verdicts = ("accepted", "rejected")
        folders = {verdict: self._folder(f"{table}_{verdict}") for verdict in verdicts}
        pending_folders = {
            verdict: folder
            for verdict, (folder, committed) in folders.items()
            if not committed
        }
        if pending_folders:
            with files.staging(spark, self.store.root) as staging_path:
                labelled_df = df.withColumn(
                    "verdict", when(is_valid, "accepted").otherwise("rejected")
                )
                labelled_df.write.partitionBy("verdict").parquet(staging_path)
                for verdict, folder in pending_folders.items():
                    if files.exists(spark, f"{staging_path}/verdict={verdict}"):
                        files.publish(
                            spark, f"{staging_path}/verdict={verdict}", folder
                        )
        # A verdict with no rows produces no partition folder, so write it as an empty table.
        accepted_df, rejected_df = (
            self.write(f"{table}_{verdict}", df.limit(0)) for verdict in verdicts
        )
        return accepted_df, rejected_df

    def _folder(self, table: str) -> tuple[str, bool]:
        """Return this run's version folder for a table and whether it is already committed."""
        entries = self.store.entries(table)
        if self.label in entries:
            return entries[self.label], True
        versions = [
            int(folder.rpartition("/")[2].partition("-")[0])
            for folder in entries.values()
        ]
        return (
            f"{self.store.root}/{table}/{max(versions, default=0) + 1:08d}-{self.label}",
            False,
        )

    def _earlier(self, table: str) -> list[str]:
        entries = self.store.entries(table)
        run_index = list(entries).index(self.label) if self.label in entries else None
        return list(entries.values())[:run_index]


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty temporary store for dry runs, deleted when the application exits."""
    return TableStore(spark, create_scratch_folder(spark, "store"))


def create_scratch_run(spark: SparkSession) -> Run:
    """Create a run against an empty store from :func:`create_scratch_store`."""
    return create_scratch_store(spark).run("preview")
