"""Read and write files in the queue folder.

A queue file is a CSV with a header, whose first two columns hold a location and its new owner. Two
optional columns order the changes: ``queued_at``, then ``seq`` as a tiebreaker.
Lines without a ``seq`` sort after those that have one, by file name and then line number.
The order is therefore independent of how files are batched.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    get,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from turfworks.functions.clock import stamped_time
from turfworks.functions.text import contains_any
from turfworks.sources import files
from turfworks.sources.cells import CAST_ERRORS_COLUMN, cast_to_schema
from turfworks.sources.csv import (
    source_file_name,
    record_cells,
    record_text,
    stream_records,
    write_csv,
)
from turfworks.sources.store import Run

QUEUE_SCHEMA = (
    "location_id BIGINT, owner_id STRING, queued_at TIMESTAMP_NTZ, seq BIGINT"
)

# Sort key for lines. When ``seq`` defaults to the line number, ``numbered_by`` identifies the source file.
LINE_ORDER = {
    "queued_at": "TIMESTAMP_NTZ",
    "numbered_by": "STRUCT<file_name: STRING, part_length: INT, part: STRING>",
    "seq": "BIGINT",
}

# File name keywords that determine how a file is applied. Plain keywords take precedence.
PLAIN_FILE_KEYWORDS = ("assoc_loc", "SFDC")
RESET_FILE_KEYWORDS = ("reset",)


def file_mode() -> Column:
    """Classify the ``file_name`` column as 'plain', 'reset' or 'unknown'."""
    return (
        when(contains_any("file_name", PLAIN_FILE_KEYWORDS), "plain")
        .when(contains_any("file_name", RESET_FILE_KEYWORDS), "reset")
        .otherwise("unknown")
    )


def enqueue(changes: DataFrame, folder: str, run: Run) -> None:
    """Enqueue ``(location_id, owner_id, seq)`` rows as one plain-mode CSV output named after the run.

    The write is atomic and idempotent: a retried run does not enqueue the rows again.
    """
    spark = changes.sparkSession
    target_path = f"{folder}/{PLAIN_FILE_KEYWORDS[0]}_{run.label}.csv"
    if files.exists(spark, target_path):
        return
    lines = changes.select(
        "location_id", "owner_id", run.moment().alias("queued_at"), "seq"
    )
    with files.staging(spark, folder) as staging_path:
        write_csv(lines, staging_path)
        files.publish(spark, staging_path, target_path)


def stream_queue(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the queue files as a stream of raw records for :func:`parse_batch_lines`."""
    return stream_records(spark, folder, files_per_batch=files_per_batch).select(
        source_file_name().alias("file_name"),
        col("_metadata.file_path").alias("path"),
        convert_timezone(None, lit("UTC"), "_metadata.file_modification_time").alias(
            "modified_at"
        ),
        record_text().alias("line_text"),
        record_cells().alias("cells"),
    )


def parse_batch_lines(batch: DataFrame) -> DataFrame:
    """Parse a micro-batch into typed, deduplicated lines, each with its ``line_no``.

    A missing ``queued_at`` falls back to the run timestamp in the file name, then the modification time.
    A line with a cast error gets a null location, so it is rejected as malformed, and keeps its
    ``line_text`` so it can be repaired.
    """
    schema = StructType.fromDDL(QUEUE_SCHEMA)
    # A single task reads each file sequentially, so these IDs increase within a file.
    records = batch.withColumn("record_id", monotonically_increasing_id())
    line_no = (
        row_number().over(Window.partitionBy("path").orderBy("record_id")).cast("long")
        - 1
    )
    raw_columns = {name: get("cells", index) for index, name in enumerate(schema.names)}
    lines = cast_to_schema(
        records.withColumns({"line_no": line_no, **raw_columns}).filter("line_no > 0"),
        schema,
    )

    part_name = substring_index("path", "/", -1)
    file_sort_key = struct(
        "file_name", length(part_name).alias("part_length"), part_name.alias("part")
    )
    return lines.groupBy(
        when(size(CAST_ERRORS_COLUMN) == 0, col("location_id")).alias("location_id"),
        "owner_id",
        coalesce("queued_at", stamped_time("file_name"), "modified_at").alias(
            "queued_at"
        ),
        when(col("seq").isNull(), file_sort_key).alias("numbered_by"),
        coalesce("seq", "line_no").alias("seq"),
        "file_name",
        when(size(CAST_ERRORS_COLUMN) > 0, col("line_text")).alias("line_text"),
    ).agg(F.min("line_no").alias("line_no"))
