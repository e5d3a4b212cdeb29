"""Append-only audit logs of processed skill and zip requests, including invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from turfworks.alignment.requests import is_skill_request, is_zip_request
from turfworks.functions.clock import run_stamp
from turfworks.functions.codes import padded_zip
from turfworks.operators.changes import filter_unlogged_rows
from turfworks.sources.store import Run, TableStore


def log_requests(request_rows: DataFrame, run_time: Column, run: Run) -> None:
    """Timestamp the requests and append those not yet logged to ``skill_log`` and ``zip_log``.

    ``run_time`` may vary by row, so requests from multiple past runs can be backfilled at once.
    """
    key_columns = ["seq", run_stamp(run_time).alias("run_stamp")]
    entries_by_log = {
        "skill_log": request_rows.filter(is_skill_request()).select(
            *key_columns,
            col("territory").alias("territory_name"),
            "employee_add",
            "skills_replace",
            "except_codes",
        ),
        "zip_log": request_rows.filter(is_zip_request()).select(
            *key_columns,
            col("town").alias("territory_name"),
            padded_zip("zip").alias("padded_zip"),
        ),
    }
    for log_name, entries in entries_by_log.items():
        run.write(
            log_name,
            filter_unlogged_rows(
                entries, run.history_before(log_name), ["run_stamp", "seq"]
            ),
        )


def read_request_logs(store: TableStore) -> DataFrame:
    """Return the union of the skill and zip logs, with ``request_kind`` identifying the source."""

    def read_log(kind: str) -> DataFrame:
        log = store.history(f"{kind}_log")
        return log.select("seq", lit(kind).alias("request_kind"), *log.columns[1:])

    return read_log("skill").unionByName(read_log("zip"), allowMissingColumns=True)
