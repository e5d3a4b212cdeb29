"""Compute the number of hierarchy levels from each user's role up to their manager's role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from turfworks.functions.text import contains_any
from turfworks.hierarchy.roles import TOP_ROLE, build_role_tree
from turfworks.operators.joins import lookup_join
from turfworks.sources.store import Run

# Only users whose company name contains one of these keywords are included.
COMPANY_KEYWORDS = ("guard", "crm")


def manager_levels(
    role_edges: DataFrame,
    users: DataFrame,
    root: str = TOP_ROLE,
    company_keywords: Sequence[str] = COMPANY_KEYWORDS,
) -> DataFrame:
    """Return the number of ``levels`` up to the manager's role for each user in a matching company.

    ``outcome`` is 'ok' or the reason ``levels`` is null: 'role_not_in_graph' or
    'not_in_manager_tree'. The distance is computed once per distinct role pair rather than per user.
    """
    manager_roles = users.select("user_id", "role_name").toDF(
        "manager_id", "manager_role"
    )
    company_users = users.filter(
        contains_any("company", company_keywords, ignore_case=True)
    )
    staff = lookup_join(company_users, manager_roles, "manager_id")

    tree = build_role_tree(role_edges, root)
    role_cols = ["role_name", "manager_role"]
    role_pairs = staff.select(*role_cols).distinct().toDF("node", "other")
    staff = lookup_join(
        staff, tree.hops_to_ancestors(role_pairs).toDF(*role_cols, "levels"), role_cols
    )
    staff = lookup_join(staff, tree.depths().toDF("role_name", "depth"), "role_name")
    outcome = (
        when(col("depth").isNull(), "role_not_in_graph")
        .when(col("levels").isNull(), "not_in_manager_tree")
        .otherwise("ok")
    )
    return staff.select(
        "user_id",
        "job_title",
        *role_cols,
        outcome.alias("outcome"),
        "levels",
        "is_active"
    )


def count_users_by_manager_level(levels: DataFrame) -> DataFrame:
    """Count total and active users by outcome and number of levels."""
    return levels.groupBy("outcome", "levels").agg(
        count("*").alias("user_count"), count_if("is_active").alias("active_count")
    )


def audit_managers(
    role_edges: DataFrame,
    users: DataFrame,
    run: Run,
    root: str = TOP_ROLE,
    company_keywords: Sequence[str] = COMPANY_KEYWORDS,
) -> DataFrame:
    """Write ``manager_levels`` and ``manager_level_counts``, and return the former."""
    levels = run.write(
        "manager_levels", manager_levels(role_edges, users, root, company_keywords)
    )
    run.write("manager_level_counts", count_users_by_manager_level(levels))
    return levels
