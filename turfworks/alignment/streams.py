"""Streaming jobs that keep the requested assignments up to date as sheets arrive.

A late-arriving sheet never overwrites a newer request. Requests are ordered by ``Seq`` if their sheet has
that column. Other requests sort after all numbered ones, by sheet timestamp (from the file name, falling
back to modification time), file name and line number. Their line number is used as ``last_seq``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, struct, when

from turfworks.alignment.requests import (
    quarantine_invalid_seq,
    parse_request_sheets,
    saved_at,
)
from turfworks.alignment.skills import is_accepted, validate_skill_requests
from turfworks.alignment.zips import zip_requests
from turfworks.crm.territories import TerritoryTables
from turfworks.operators.groups import last_per_key
from turfworks.operators.joins import lookup_join
from turfworks.sources.sheets import SheetFormat, stream_sheets
from turfworks.sources.store import Run, TableStore
from turfworks.streaming.batches import maintain_table, merge_by

_ORDER_COLUMNS = ["last_sheet", "last_seq"]


def track_zip_assignments(
    folder: str,
    tables: TerritoryTables,
    store: TableStore,
    sheet_format: SheetFormat = SheetFormat(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new sheets into ``zip_assignments`` and return the latest requested territory for each zip."""

    def get_latest_per_zip(requests: DataFrame) -> DataFrame:
        latest = F.max(struct(*_ORDER_COLUMNS, "town")).alias("last")
        request_count = F.sum("request_count")
        aggregated = requests.groupBy("padded_zip").agg(
            latest, request_count.alias("request_count")
        )
        return aggregated.select("padded_zip", "last.*", "request_count")

    def aggregate_batch(batch: DataFrame, run: Run) -> DataFrame:
        requests = zip_requests(_parse_request_batch(batch, run))
        return get_latest_per_zip(
            requests.select(
                "padded_zip", "town", "seq.*", lit(1).alias("request_count")
            )
        )

    def merge_state(aggregates: DataFrame) -> DataFrame:
        return lookup_join(
            get_latest_per_zip(aggregates), tables.ids_by_name("town"), "town"
        ).select("padded_zip", "town", *_ORDER_COLUMNS, "territory_id", "request_count")

    stream = stream_sheets(store.spark, folder, sheet_format, files_per_batch)
    return maintain_table(
        stream, store, "zip_assignments", aggregate_batch, merge_by(merge_state)
    ).drop("last_sheet")


def track_skill_assignments(
    folder: str,
    tables: TerritoryTables,
    users: DataFrame,
    store: TableStore,
    sheet_format: SheetFormat = SheetFormat(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new sheets into ``skill_assignments`` and return the latest requested owner for each skill."""

    def deduplicate(assignments: DataFrame) -> DataFrame:
        return last_per_key(assignments, ["territory_id", "skill_code"], _ORDER_COLUMNS)

    def aggregate_batch(batch: DataFrame, run: Run) -> DataFrame:
        validated = validate_skill_requests(
            _parse_request_batch(batch, run), tables, users
        )
        accepted, _ = run.write_apart(
            "tracked_skill_requests", validated, is_accepted()
        )
        assignments = accepted.select(
            "territory_id",
            explode("skill_codes").alias("skill_code"),
            col("employee_add").alias("owner_id"),
            "seq.*",
        )
        return deduplicate(assignments)

    stream = stream_sheets(store.spark, folder, sheet_format, files_per_batch)
    return maintain_table(
        stream, store, "skill_assignments", aggregate_batch, merge_by(deduplicate)
    ).drop("last_sheet")


def _parse_request_batch(batch: DataFrame, run: Run) -> DataFrame:
    """Parse a micro-batch into request rows, with ``seq`` as a sort key across all sheets."""
    sheets = parse_request_sheets(batch)
    run.write("sheets_rejected", sheets.rejected())
    sheet_key = struct(
        saved_at().alias("saved_at"),
        "file_name",
        length("path").alias("path_length"),
        "path",
    )
    sort_key = struct(
        when(col("seq").isNull(), sheet_key).alias("last_sheet"),
        coalesce("seq", "file_line").alias("last_seq"),
    )
    return quarantine_invalid_seq(sheets.with_layout(), run).withColumn("seq", sort_key)
