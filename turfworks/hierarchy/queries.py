"""Hierarchy queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.hierarchy import managers, roles
from turfworks.sources.store import create_scratch_run
from turfworks.sources.tables import read_table, read_tables


def manager_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of levels from each user's role up to their manager's role."""
    return managers.audit_managers(
        *_read_inputs(spark, folder), create_scratch_run(spark)
    ).drop("is_active")


def manager_distance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by distance to their manager, or by the reason it cannot be computed."""
    return managers.count_users_by_manager_level(
        managers.manager_levels(*_read_inputs(spark, folder))
    )


def role_parent_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the role edges, keeping the latest parent for each role."""
    return roles.get_latest_parents(read_table(spark, folder, "role_edges"))


def role_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parent and children of each role."""
    return roles.find_neighbours(read_table(spark, folder, "role_edges"))


def role_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return all shortest paths from the root role to each reachable role."""
    return roles.find_shortest_paths(read_table(spark, folder, "role_edges"))


def role_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roles unreachable from the root role, labelled by connected component."""
    return roles.find_disconnected_roles(*_read_inputs(spark, folder))


def role_headcount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up role and user counts over each role's subtree."""
    return roles.roll_up_headcounts(*_read_inputs(spark, folder))


def _read_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "role_edges", "crm_users")
