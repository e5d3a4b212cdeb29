"""Incremental, exactly-once ingestion of request sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from turfworks.alignment.requests import (
    REQUEST_COLUMNS,
    quarantine_invalid_seq,
    parse_request_sheets,
)
from turfworks.operators.changes import apply_updates
from turfworks.operators.joins import lookup_join
from turfworks.operators.ordered import with_ordered_group_columns
from turfworks.plans.shaping import run_concurrently
from turfworks.sources.csv import list_csv_files
from turfworks.sources.sheets import SheetFormat, scan_sheets
from turfworks.sources.store import Run

_FILE_VERSION_KEY = ["path", "modified_at"]


def ingest_new_sheets(
    folder: str, run: Run, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Ingest new sheets and return their request rows, continuing ``seq`` from previous runs.

    ``sheet_files`` records each ingested file and its rejection reason, if any. Sheets stay in
    the folder and may be archived at any time after the run. A re-saved sheet counts as new only if
    its requests differ from all its previous versions, so restoring a folder does not replay requests.
    Rows are ordered by their source ``seq``, falling back to file name and line number.
    """
    if (ingested := run.written("request_rows")) is not None:
        return ingested
    scan = scan_sheets(run.store.spark, folder, sheet_format)
    file_history = run.history_before("sheet_files")
    if file_history is None:
        sheets = parse_request_sheets(scan)
        new_files, seq_offset = sheets.files, lit(0)
    else:
        sheets = parse_request_sheets(_prune_old_files(scan, folder, file_history))
        new_files = sheets.files.join(file_history, _FILE_VERSION_KEY, "left_anti")
        new_files = _skip_unchanged_files(new_files, sheets.digests(), run).select(
            *file_history.columns
        )
        seq_offset = coalesce(
            file_history.select(F.sum("record_count")).scalar(), lit(0)
        )

    ingested = run.write("sheet_files", new_files).filter(col("reason").isNull())
    valid_rows, _ = run_concurrently(
        run.store.spark,
        lambda: quarantine_invalid_seq(
            lookup_join(sheets.with_layout(), ingested, "path", "left_semi"), run
        ),
        lambda: run.write(
            "sheet_digests", sheets.digests().join(ingested, "path", "left_semi")
        ),
    )
    numbered_rows = with_ordered_group_columns(
        valid_rows, [], ["seq", "file_name", "line_no"]
    ).select(
        (seq_offset + col("position") + 1).alias("seq"),
        "file_name",
        "line_no",
        *REQUEST_COLUMNS,
    )
    return run.write("request_rows", numbered_rows)


def _skip_unchanged_files(
    new_files: DataFrame, digests: DataFrame, run: Run
) -> DataFrame:
    """Mark files whose path and digest were already ingested as ``unchanged``, with zero records."""
    if (digest_history := run.history_before("sheet_digests")) is None:
        return new_files
    unchanged = digests.join(digest_history, ["path", "digest"], "left_semi").select(
        "path",
        lit("unchanged").alias("reason"),
        lit(0).cast("long").alias("record_count"),
    )
    return apply_updates(new_files, unchanged, ["path"])


def _prune_old_files(
    scan: DataFrame, folder: str, file_history: DataFrame
) -> DataFrame:
    """Filter out files older than the oldest new file. Spark prunes them before opening any files."""
    new_files = list_csv_files(scan.sparkSession, folder).join(
        file_history, _FILE_VERSION_KEY, "left_anti"
    )
    (min_modified_micros,) = new_files.agg(unix_micros(F.min("modified_at"))).first()
    return scan.filter(
        col("modified_at") >= timestamp_micros(lit(min_modified_micros).cast("long"))
    )
