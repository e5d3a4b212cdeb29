"""Parse request sheets, which hold skill requests and zip requests in adjacent column groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    convert_timezone,
    explode,
    lit,
    when,
)

from turfworks.functions.clock import stamped_time
from turfworks.sources.sheets import ParsedSheets, parse_sheets
from turfworks.sources.store import Run

# Request column names mapped to their headers in the sheet template.
SKILL_HEADERS = {
    "territory": "Territory",
    "employee_add": "EmployeeAdd",
    "skills_replace": "SkillsReplace",
    "except_codes": "Except",
}
ZIP_HEADERS = {"zip": "Zip", "town": "Town"}
REQUEST_COLUMNS = [*SKILL_HEADERS, *ZIP_HEADERS]


def parse_request_sheets(raw_sheets: DataFrame) -> ParsedSheets:
    """Parse raw request sheets, including the optional ``Seq`` sequence number column."""
    return parse_sheets(
        raw_sheets,
        {**SKILL_HEADERS, **ZIP_HEADERS, "seq": "Seq"},
        required=REQUEST_COLUMNS,
    )


def quarantine_invalid_seq(rows: DataFrame, run: Run) -> DataFrame:
    """Cast ``seq`` to long and return the valid rows. The input must include the sheet layout columns.

    If a sheet has a ``Seq`` column, requests with a missing or non-integer value are written to
    ``misnumbered_requests``. If it has no such column, ``seq`` is null for all its rows.
    """
    parsed_seq = col("seq").try_cast("long")
    has_invalid_seq = (
        (col("at.seq") >= 0)
        & parsed_seq.isNull()
        & (is_skill_request() | is_zip_request())
    )
    reason = lit("unreadable Seq").alias("reason")
    rejected = rows.filter(has_invalid_seq).select(
        "file_name", "line_no", "seq", *REQUEST_COLUMNS, reason
    )
    run.write("misnumbered_requests", rejected)
    return rows.filter(~has_invalid_seq).withColumn("seq", parsed_seq)


def saved_at() -> Column:
    """Return the sheet's UTC timestamp from its file name, falling back to its modification time."""
    return coalesce(
        stamped_time("file_name"), convert_timezone(None, lit("UTC"), "modified_at")
    )


def is_skill_request() -> Column:
    """Return whether a row contains a skill request."""
    return col("territory").isNotNull()


def is_zip_request() -> Column:
    """Return whether a row contains a zip request."""
    return col("zip").isNotNull() & col("town").isNotNull()


def split_requests(rows: DataFrame) -> DataFrame:
    """Explode to one row per request, adding ``request_kind`` and nulling the other kind's columns."""
    request_kinds = array(
        when(is_skill_request(), "skill"), when(is_zip_request(), "zip")
    )
    is_skill = col("request_kind") == "skill"
    return rows.withColumn(
        "request_kind", explode(array_compact(request_kinds))
    ).withColumns(
        {
            **{col_name: when(is_skill, col(col_name)) for col_name in SKILL_HEADERS},
            **{col_name: when(~is_skill, col(col_name)) for col_name in ZIP_HEADERS},
        }
    )
