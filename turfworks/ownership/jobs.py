"""Jobs that realign locations and enqueue the resulting owner changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from turfworks.crm.accounts import locations
from turfworks.crm.territories import TerritoryTables
from turfworks.owner_queue.folder import enqueue
from turfworks.owner_queue.jobs import get_current_locations, drain_queue
from turfworks.ownership.realign import (
    OWNER_COLUMNS,
    VERTICAL_SKILLS,
    VerticalSkills,
    resolve_owners,
    is_owner_changed,
)
from turfworks.plans.shaping import run_concurrently
from turfworks.sources.store import Run


def realign(
    links: DataFrame,
    tables: TerritoryTables,
    run: Run,
    queue_folder: str | None = None,
    territory_names: Sequence[str] | None = None,
    changed_only: bool = True,
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Resolve and return the target owners for all territories, or only the named ones.

    Assignments are written to ``realignments_accepted``, and territory-location pairs whose skill has
    no owner to ``realignments_rejected``. If ``queue_folder`` is set, assignments are also enqueued,
    ordered so that the highest territory ID takes precedence for a location in several territories.
    """
    if territory_names is not None:
        selected_territories = tables.territories.filter(
            col("territory_name").isin(list(territory_names))
        )
        tables = tables.only(selected_territories.select("territory_id"))
    has_owner = col("reason").isNull()
    should_assign = has_owner & is_owner_changed() if changed_only else has_owner
    resolved = resolve_owners(links, tables, verticals).filter(
        should_assign | (col("reason") == "no_skill_owner")
    )
    target_owners, _ = run.write_apart("realignments", resolved, has_owner)
    if queue_folder is not None:
        lines = target_owners.withColumnsRenamed(
            {"new_owner_id": "owner_id", "territory_id": "seq"}
        )
        enqueue(lines, queue_folder, run)
    return target_owners.select(*OWNER_COLUMNS)


def reload_owners(
    links: DataFrame, tables: TerritoryTables, run: Run, queue_folder: str
) -> DataFrame:
    """Enqueue all target owners, drain the queue, and return each location's old and new owner."""
    current_locations = get_current_locations(
        run.store.latest("locations"), locations(links, "owner_id")
    )
    owners_before, _ = run_concurrently(
        run.store.spark,
        lambda: run.write(
            "owners_before_reload", current_locations.select("location_id", "owner_id")
        ),
        lambda: realign(links, tables, run, queue_folder, changed_only=False),
    )
    queued_by_this_run = col("last_queued_at") == run.moment()
    owners_after = drain_queue(queue_folder, owners_before, None, run.store).select(
        "location_id",
        col("owner_id").alias("new_owner_id"),
        when(queued_by_this_run, col("last_seq")).alias("territory_id"),
    )
    return (
        owners_before.withColumnRenamed("owner_id", "old_owner_id")
        .join(owners_after, "location_id")
        .withColumn("changed", is_owner_changed())
    )
