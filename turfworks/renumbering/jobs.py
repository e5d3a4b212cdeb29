"""Jobs that propose new territory names and write them to a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turfworks.functions.codes import code_number
from turfworks.functions.text import is_distinct_from
from turfworks.operators.changes import apply_updates, append_new_export_rows
from turfworks.renumbering.names import (
    flag_shared_names,
    misnamed_territories,
    new_names,
)
from turfworks.sources.store import Run


def propose_names(territories: DataFrame, run: Run) -> DataFrame:
    """Return proposed names, quarantining territories with unparseable codes in ``renumbering_rejected``."""
    has_valid_code = code_number("territory_code").isNotNull()
    valid_df, _ = run.write_apart(
        "renumbering", misnamed_territories(territories), has_valid_code
    )
    return new_names(valid_df)


def rename_territories(territories: DataFrame, run: Run) -> DataFrame:
    """Merge the new names into ``territories`` and return all final names with duplicates flagged."""
    current_df = append_new_export_rows(
        run.before("territories"), territories, ["territory_id"]
    )
    renames_df = run.write("territory_renames", propose_names(current_df, run))
    updates_df = renames_df.select(
        "territory_id", col("new_name").alias("territory_name")
    )
    updated_df = run.write(
        "territories", apply_updates(current_df, updates_df, ["territory_id"])
    )
    return (
        flag_shared_names(updated_df)
        .join(renames_df, "territory_id", "left")
        .select(
            "territory_id",
            col("territory_name").alias("final_name"),
            is_distinct_from("old_name", "new_name").alias("renamed"),
            "name_shared",
        )
    )
