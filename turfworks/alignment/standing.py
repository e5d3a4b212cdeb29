"""Track the latest (standing) request for each zip, territory skill and manager from manually filled sheets.

These sheets have no sequence numbers. Requests are ordered by sheet submission time, then file name,
then line number, so the result does not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, struct, when

from turfworks.alignment.requests import parse_request_sheets, saved_at
from turfworks.alignment.skills import is_accepted, validate_skill_requests
from turfworks.alignment.zips import zip_requests
from turfworks.crm.territories import TerritoryTables
from turfworks.operators.joins import lookup_join
from turfworks.sources.sheets import SheetFormat, record_offset, stream_sheets
from turfworks.sources.store import Run, TableStore
from turfworks.streaming.batches import maintain_table, merge_by

# Sentinel skill code for zip and manager items.
NO_SKILL = 0

_ITEM_KEY = ["item_kind", "item_name", "skill_code"]
_FILE_LOG_TABLE = "standing_sheet_files"


def track_standing_requests(
    folder: str,
    tables: TerritoryTables,
    users: DataFrame,
    store: TableStore,
    submissions: DataFrame | None = None,
    sheet_format: SheetFormat = SheetFormat(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new sheets into ``standing_requests`` and return each item's latest request and ``request_count``.

    ``submissions`` maps each ``file_name`` to its ``handed_in_at`` time; the earliest entry is used. Sheets
    without an entry fall back to the timestamp in their file name, then to their modification time.

    Invalid requests are written to ``standing_skill_requests_rejected`` with their ``outcome``.
    ``standing_sheet_files`` logs every file, with a ``reason`` if it was skipped for a missing column.
    """

    def aggregate_batch(batch: DataFrame, run: Run) -> DataFrame:
        sheets = parse_request_sheets(batch)
        run.write(_FILE_LOG_TABLE, sheets.files)
        rows = _add_global_seq(sheets.with_layout(), submissions)
        validated = validate_skill_requests(rows, tables, users)
        accepted, _ = run.write_apart(
            "standing_skill_requests", validated, is_accepted()
        )
        items = _extract_zip_items(rows).unionByName(_extract_territory_items(accepted))
        return _get_latest_requests(items.withColumn("request_count", lit(1)))

    def merge_state(aggregates: DataFrame) -> DataFrame:
        # A sheet's part files may arrive in different batches, so compute line numbers over all files seen so far.
        offsets = store.history(_FILE_LOG_TABLE).select(
            "path", record_offset().alias("offset")
        )
        latest = _get_latest_requests(aggregates)
        line_no = (col("offset") + col("seq.file_line")).cast("int")
        return lookup_join(
            latest.withColumn("path", col("seq.path")), offsets, "path"
        ).select(
            *_ITEM_KEY,
            "assigned_to",
            "seq.file_name",
            line_no.alias("line_no"),
            "request_count",
            "seq"
        )

    stream = stream_sheets(store.spark, folder, sheet_format, files_per_batch)
    return maintain_table(
        stream, store, "standing_requests", aggregate_batch, merge_by(merge_state)
    ).drop("seq")


def _add_global_seq(rows: DataFrame, submissions: DataFrame | None) -> DataFrame:
    """Set ``seq`` to a struct sort key that orders rows across all sheets."""
    timestamp = saved_at()
    if submissions is not None:
        first_submissions = submissions.groupBy("file_name").agg(
            F.min("handed_in_at").alias("handed_in_at")
        )
        rows = lookup_join(rows, first_submissions, "file_name")
        timestamp = coalesce("handed_in_at", timestamp)
    sort_cols = [
        timestamp.alias("handed_in_at"),
        "file_name",
        length("path").alias("path_length"),
        "path",
        "file_line",
    ]
    return rows.withColumn("seq", struct(*sort_cols))


def _extract_zip_items(rows: DataFrame) -> DataFrame:
    return zip_requests(rows).select(
        lit("zip").alias("item_kind"),
        col("padded_zip").alias("item_name"),
        lit(NO_SKILL).alias("skill_code"),
        col("town").alias("assigned_to"),
        "seq",
    )


def _extract_territory_items(accepted: DataFrame) -> DataFrame:
    is_manager = col("outcome") == "manager_change"
    return accepted.select(
        when(is_manager, "manager").otherwise("skill").alias("item_kind"),
        col("territory").alias("item_name"),
        explode(when(is_manager, lit([NO_SKILL])).otherwise(col("skill_codes"))).alias(
            "skill_code"
        ),
        col("employee_add").alias("assigned_to"),
        "seq",
    )


def _get_latest_requests(requests: DataFrame) -> DataFrame:
    latest = F.max(struct("seq", "assigned_to"))
    request_count = F.sum("request_count")
    aggregated = requests.groupBy(*_ITEM_KEY).agg(
        latest.alias("last"), request_count.alias("request_count")
    )
    return aggregated.select(*_ITEM_KEY, "last.*", "request_count")
