"""Alignment queries over a folder of exported tables. Jobs run against a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turfworks.alignment import audit, jobs, reports
from turfworks.alignment.requests import is_skill_request
from turfworks.alignment.selectors import expand_selectors, triggers_realignment
from turfworks.alignment.zips import ZipPlan
from turfworks.crm.territories import SkillCatalogue, TerritoryTables
from turfworks.functions.arrays import join_sorted
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table


def zip_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postal mappings after moving the requested zips to their new territories."""
    return jobs.align_zips(*_read_zip_inputs(spark, folder), create_scratch_run(spark))


def territory_provisioning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the territories created for zip requests, each copied from a template in the same town."""
    return jobs.provision_territories(
        *_read_zip_inputs(spark, folder), create_scratch_run(spark)
    )


def zip_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each zip request: moved, unchanged, superseded or rejected."""
    plan = ZipPlan.make(*_read_zip_inputs(spark, folder))
    accepted, rejected = jobs.quarantine_zip_requests(plan, create_scratch_run(spark))
    return accepted.union(rejected).drop("town")


def zip_request_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zips requested for more than one territory, with the latest requested territory."""
    return reports.find_conflicting_zips(read_table(spark, folder, "request_rows"))


def skill_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skill table after assigning skills to the requested employees."""
    return jobs.update_skills(
        *_read_skill_inputs(spark, folder), create_scratch_run(spark)
    )


def territory_manager_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's manager before and after applying the manager requests."""
    return jobs.change_managers(
        *_read_skill_inputs(spark, folder), create_scratch_run(spark)
    )


def skill_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each skill request: its change type or rejection reason."""
    inputs = _read_skill_inputs(spark, folder)
    accepted, rejected = jobs.quarantine_skill_requests(
        *inputs, create_scratch_run(spark)
    )
    return accepted.union(rejected).select("seq", "territory_id", "outcome")


def skill_selector_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each request's free-text selector into skill codes."""
    requests = read_table(spark, folder, "request_rows").filter(is_skill_request())
    return expand_selectors(requests, SkillCatalogue.read(spark, folder)).select(
        "seq",
        "selector_kind",
        join_sorted("skill_codes", ",").alias("skill_codes"),
        triggers_realignment().alias("triggers_realignment"),
    )


def unknown_territory_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the territory names in request sheets that match no existing territory."""
    rows, tables = _read_zip_inputs(spark, folder)
    return reports.find_unknown_territory_names(rows, tables.territories)


def request_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log every request with its sheet's submission time and return the audit logs."""
    run = create_scratch_run(spark)
    audit.log_requests(
        read_table(spark, folder, "request_rows"), col("dropped_at"), run
    )
    return audit.read_request_logs(run.store)


def _read_zip_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, TerritoryTables]:
    return read_table(spark, folder, "request_rows"), TerritoryTables.read(
        spark, folder
    )


def _read_skill_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, TerritoryTables, DataFrame]:
    return *_read_zip_inputs(spark, folder), read_table(spark, folder, "crm_users")
