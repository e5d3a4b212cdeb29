"""Jobs that consume the queue. Streaming jobs stop once all available files are processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turfworks.operators.changes import append_new_export_rows, filter_unlogged_rows
from turfworks.operators.joins import lookup_join
from turfworks.owner_queue import changes
from turfworks.owner_queue.folder import LINE_ORDER, parse_batch_lines, stream_queue
from turfworks.owner_queue.reports import build_ledger_entries, total_ledger
from turfworks.plans.scratch import materialise, memoise
from turfworks.sources.store import Run, TableStore
from turfworks.streaming.batches import append_to_log, maintain_table, merge_by

# Deduplication key for lines that are delivered more than once.
_LINE_KEY = [*LINE_ORDER, "file_name", "location_id", "owner_id"]


def get_current_locations(stored: DataFrame | None, exported: DataFrame) -> DataFrame:
    """Return the stored location table, if any, plus the exported locations missing from it."""
    return append_new_export_rows(stored, exported, ["location_id"])


def quarantine_lines(
    lines: DataFrame, locations: DataFrame, users: DataFrame | None, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Validate lines, write ``queue_lines_accepted`` and ``queue_lines_rejected``, and return both."""
    validated = changes.validate_lines(lines, locations, users)
    return run.write_apart("queue_lines", validated, col("reason").isNull())


def drain_queue(
    folder: str,
    locations: DataFrame,
    users: DataFrame | None,
    store: TableStore,
    files_per_batch: int | None = None,
    placeholder: str = changes.PLACEHOLDER_OWNER,
) -> DataFrame:
    """Apply each pending file to the store's ``locations`` table once, and return that table.

    Every write is logged in order to ``applied_writes``, so a reset appears as the placeholder
    followed by the actual owner. Updates are merged into the table from that log.
    """
    get_exported_locations = memoise(lambda: materialise(locations))

    def process_batch(batch: DataFrame, run: Run) -> DataFrame:
        accepted, _ = quarantine_lines(
            parse_batch_lines(batch), get_exported_locations(), users, run
        )
        return changes.get_final_writes(
            run.write("applied_writes", changes.expand_resets(accepted, placeholder))
        )

    def merge_writes(stored: DataFrame | None, writes: DataFrame) -> DataFrame:
        current_locations = get_current_locations(stored, get_exported_locations())
        return changes.merge_owner_updates(
            current_locations, changes.get_final_writes(writes)
        )

    stream = stream_queue(store.spark, folder, files_per_batch)
    return maintain_table(stream, store, "locations", process_batch, merge_writes)


def update_file_ledger(
    folder: str, store: TableStore, files_per_batch: int | None = None
) -> DataFrame:
    """Add per-file statistics for the pending files to ``queue_ledger``, and return that table."""

    def process_batch(batch: DataFrame, run: Run) -> DataFrame:
        new_lines = filter_unlogged_rows(
            parse_batch_lines(batch), run.history_before("queue_lines_seen"), _LINE_KEY
        )
        return total_ledger(
            build_ledger_entries(run.write("queue_lines_seen", new_lines))
        )

    stream = stream_queue(store.spark, folder, files_per_batch)
    return maintain_table(
        stream, store, "queue_ledger", process_batch, merge_by(total_ledger)
    )


def log_owner_writes(
    folder: str,
    locations: DataFrame,
    users: DataFrame | None,
    store: TableStore,
    files_per_batch: int | None = None,
    placeholder: str = changes.PLACEHOLDER_OWNER,
) -> DataFrame:
    """Append the writes requested by the pending files to ``owner_writes``, and return that log."""
    get_exported_locations = memoise(lambda: materialise(locations))

    def process_batch(batch: DataFrame, run: Run) -> DataFrame:
        new_lines = filter_unlogged_rows(
            parse_batch_lines(batch), run.history_before("owner_writes"), _LINE_KEY
        )
        accepted = lookup_join(
            changes.filter_well_formed_lines(new_lines, users),
            get_exported_locations(),
            "location_id",
            "left_semi",
        )
        return changes.expand_resets(accepted, placeholder)

    stream = stream_queue(store.spark, folder, files_per_batch)
    return append_to_log(stream, store, "owner_writes", process_batch)


def apply_backlog(
    lines: DataFrame, locations: DataFrame, users: DataFrame | None, run: Run
) -> DataFrame:
    """Merge a table of queued lines into ``locations`` in one batch, and return the net changes."""
    current_locations = materialise(
        get_current_locations(run.before("locations"), locations)
    )
    latest_lines = materialise(
        changes.compact_lines(changes.filter_well_formed_lines(lines.distinct(), users))
    )
    outputs = {
        "net_owner_changes": changes.get_net_changes(current_locations, latest_lines),
        "locations": changes.merge_owner_updates(current_locations, latest_lines),
    }
    return run.write_all(outputs)["net_owner_changes"]
