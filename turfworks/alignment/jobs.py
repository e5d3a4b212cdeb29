"""Jobs that apply requests to the territory tables in a store.

Each run starts from the stored tables and uses ``tables`` only for rows missing from them.
Jobs are idempotent: retrying with the same run completes only the remaining steps.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count

from turfworks.alignment import skills
from turfworks.alignment.audit import log_requests
from turfworks.alignment.intake import ingest_new_sheets
from turfworks.alignment.provisioning import copy_templates, insert_territories
from turfworks.alignment.selectors import triggers_realignment
from turfworks.alignment.zips import REJECTED_OUTCOMES, ZipPlan
from turfworks.crm.territories import SkillCatalogue, TerritoryTables
from turfworks.operators.changes import apply_updates
from turfworks.operators.joins import lookup_join
from turfworks.ownership.jobs import realign
from turfworks.ownership.realign import VERTICAL_SKILLS, VerticalSkills
from turfworks.plans.shaping import run_concurrently
from turfworks.sources.sheets import SheetFormat
from turfworks.sources.store import Run

_QUEUED_CHANGES_SCHEMA = "territory_name STRING, location_id BIGINT, old_owner_id STRING, new_owner_id STRING"


def run_alignment(
    sheet_folder: str,
    queue_folder: str,
    tables: TerritoryTables,
    links: DataFrame,
    users: DataFrame,
    run: Run,
    sheet_format: SheetFormat = SheetFormat(),
    verticals: VerticalSkills = VERTICAL_SKILLS,
) -> DataFrame:
    """Process all new request sheets and return the owner changes that were queued.

    Zip requests are applied first, so skill requests can reference the territories they create. Territories
    are realigned once, on the final state, and only if a request selected one of their location skills.
    An incomplete run keeps its claim on its sheets, so it must be resumed before another can start.
    Only the tables changed by the requests are rewritten.
    """
    non_blocking_runs = {run.label, *run.store.entries("queued_owner_changes")}
    if incomplete_runs := run.store.entries("sheet_files").keys() - non_blocking_runs:
        raise RuntimeError(f"Resume the unfinished run {min(incomplete_runs)} first.")

    rows = ingest_new_sheets(sheet_folder, run, sheet_format)
    if rows.isEmpty():
        return run.write(
            "queued_owner_changes",
            run.store.spark.createDataFrame([], _QUEUED_CHANGES_SCHEMA),
        )
    tables, _, changed_tables = _move_zips(rows, tables.before(run), run)
    accepted, _ = quarantine_skill_requests(rows, tables, users, run)
    (outcomes,) = accepted.agg(collect_set("outcome")).first()
    if "manager_change" in outcomes:
        tables = _apply_manager_changes(
            tables, skills.get_latest_manager_changes(accepted)
        )
        changed_tables.add("territories")
    if "skill_change" in outcomes:
        tables = replace(tables, skills=skills.assign_skills(accepted, tables))
        changed_tables.add("skills")
    tables = tables.save(run, *changed_tables)

    territories_to_realign = (
        accepted.filter(triggers_realignment()).select("territory_id").distinct()
    )
    owner_changes, _ = run_concurrently(
        run.store.spark,
        lambda: realign(
            links,
            tables.only(territories_to_realign),
            run,
            queue_folder,
            verticals=verticals,
        ),
        lambda: log_requests(rows, run.moment(), run),
    )
    queued_changes = lookup_join(
        owner_changes, tables.territories, "territory_id"
    ).select("territory_name", "location_id", "old_owner_id", "new_owner_id")
    return run.write("queued_owner_changes", queued_changes)


def align_zips(rows: DataFrame, tables: TerritoryTables, run: Run) -> DataFrame:
    """Apply the zip requests and return every mapping with its old and new territory."""
    tables, moves, changed_tables = _move_zips(rows, tables.before(run), run)
    tables = tables.save(run, *changed_tables)
    territory_names = tables.territories.select("territory_id", "territory_name")
    return (
        lookup_join(tables.mappings, territory_names, "territory_id")
        .join(moves.drop("territory_id"), "mapping_id", "left")
        .select(
            "mapping_id",
            "postal_code",
            coalesce("old_territory_name", "territory_name").alias(
                "old_territory_name"
            ),
            col("territory_name").alias("new_territory_name"),
            moves.old_territory_name.isNotNull().alias("moved"),
        )
    )


def provision_territories(
    rows: DataFrame, tables: TerritoryTables, run: Run
) -> DataFrame:
    """Create and return the territories required by the zip requests, without moving any zips."""
    tables = tables.before(run)
    new_territories = _create_territories(ZipPlan.make(rows, tables), tables, run)
    tables = insert_territories(new_territories, tables).save(
        run, "territories", "skills"
    )
    skill_counts = (
        tables.only(new_territories.select("territory_id"))
        .skills.groupBy("territory_id")
        .agg(count("*").cast("int").alias("skill_count"))
    )
    return new_territories.drop("owner_id").join(skill_counts, "territory_id")


def update_skills(
    rows: DataFrame, tables: TerritoryTables, users: DataFrame, run: Run
) -> DataFrame:
    """Apply the skill requests and return every skill with its ``change_kind``."""
    updated_skills = _write_skills(rows, tables.before(run), users, run)
    return updated_skills.select(
        "territory_id", "skill_code", "owner_id", "skill_status", "change_kind"
    )


def staff_territories(
    rows: DataFrame,
    catalogue: DataFrame,
    tables: TerritoryTables,
    users: DataFrame,
    run: Run,
) -> DataFrame:
    """Create the territories required by the zip requests, then apply the skill requests. No zips are moved.

    ``catalogue`` maps each ``selector_code`` to its skills, one row per ``skill_code``. Stored skills not
    in the catalogue are unchanged. Returns every skill with an ``added`` flag (true if this run added it)
    and an ``origin_id``: the template id for a new territory, otherwise the territory id.
    """
    tables = replace(tables, catalogue=SkillCatalogue.from_table(catalogue)).before(run)
    new_territories = _create_territories(ZipPlan.make(rows, tables), tables, run)
    if not new_territories.isEmpty():
        tables = insert_territories(new_territories, tables).save(run, "territories")
    origins = tables.territories.select("territory_id", "territory_name").join(
        new_territories.select("territory_id", "template_id"), "territory_id", "left"
    )
    return (
        _write_skills(rows, tables, users, run)
        .join(origins, "territory_id")
        .select(
            coalesce("template_id", "territory_id").alias("origin_id"),
            "territory_name",
            "skill_code",
            "owner_id",
            "skill_status",
            (col("template_id").isNotNull() | (col("change_kind") == "added")).alias(
                "added"
            ),
        )
    )


def change_managers(
    rows: DataFrame, tables: TerritoryTables, users: DataFrame, run: Run
) -> DataFrame:
    """Apply the manager requests and return every territory with its old and new owner."""
    tables = tables.before(run)
    validated = skills.validate_skill_requests(rows, tables, users)
    manager_changes = run.write(
        "manager_changes", skills.get_latest_manager_changes(validated)
    )
    _apply_manager_changes(tables, manager_changes).save(run, "territories")
    old_territories = tables.territories.withColumnRenamed("owner_id", "old_owner_id")
    return old_territories.join(manager_changes, "territory_id", "left").select(
        "territory_id",
        "territory_name",
        "old_owner_id",
        coalesce("owner_id", "old_owner_id").alias("new_owner_id"),
        "request_seq",
    )


def quarantine_skill_requests(
    rows: DataFrame, tables: TerritoryTables, users: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Write ``skill_requests_accepted`` and ``skill_requests_rejected``, and return both."""
    validated = skills.validate_skill_requests(rows, tables, users)
    return run.write_apart("skill_requests", validated, skills.is_accepted())


def quarantine_zip_requests(plan: ZipPlan, run: Run) -> tuple[DataFrame, DataFrame]:
    """Write ``zip_requests_accepted`` and ``zip_requests_rejected``, and return both."""
    is_rejected = col("outcome").isin(REJECTED_OUTCOMES)
    return run.write_apart("zip_requests", plan.outcomes(), ~is_rejected)


def _move_zips(
    rows: DataFrame, tables: TerritoryTables, run: Run
) -> tuple[TerritoryTables, DataFrame, set[str]]:
    """Write the zip request results; return the updated (unsaved) tables, the moves and the changed table names."""
    plan = ZipPlan.make(rows, tables)
    new_territories, _ = run_concurrently(
        run.store.spark,
        lambda: _create_territories(plan, tables, run),
        lambda: quarantine_zip_requests(plan, run),
    )
    moves = run.write("zip_moves", plan.moves(new_territories))
    changed_tables = set()
    if not moves.isEmpty():
        updates = moves.select("mapping_id", "territory_id")
        tables = replace(
            tables, mappings=apply_updates(tables.mappings, updates, ["mapping_id"])
        )
        changed_tables.add("mappings")
    if not new_territories.isEmpty():
        tables = insert_territories(new_territories, tables)
        changed_tables |= {"territories", "skills"}
    return tables, moves, changed_tables


def _create_territories(plan: ZipPlan, tables: TerritoryTables, run: Run) -> DataFrame:
    towns_without_template = plan.missing_towns.filter(col("template_id").isNull())
    outputs = {
        "towns_without_template": towns_without_template.select("town"),
        "new_territories": copy_templates(plan.missing_towns, tables),
    }
    return run.write_all(outputs)["new_territories"]


def _write_skills(
    rows: DataFrame, tables: TerritoryTables, users: DataFrame, run: Run
) -> DataFrame:
    accepted, _ = quarantine_skill_requests(rows, tables, users, run)
    return (
        replace(tables, skills=skills.assign_skills(accepted, tables))
        .save(run, "skills")
        .skills
    )


def _apply_manager_changes(
    tables: TerritoryTables, manager_changes: DataFrame
) -> TerritoryTables:
    updates = manager_changes.select("territory_id", "owner_id")
    return replace(
        tables, territories=apply_updates(tables.territories, updates, ["territory_id"])
    )
