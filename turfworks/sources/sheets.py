"""Read manually created CSV sheets by column name, tracking each record's line number.

Spark's CSV source applies one column order to all files, but the order can vary between sheets. Records
are therefore scanned as variable-length arrays, and columns are resolved from each file's header row.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from turfworks.operators.joins import lookup_join
from turfworks.operators.ordered import with_ordered_group_columns
from turfworks.plans.scratch import materialise
from turfworks.sources.cells import CAST_ERRORS_COLUMN, get_cast_errors, cast_to_schema
from turfworks.sources.csv import (
    source_file_name,
    file_version_columns,
    record_cells,
    scan_records,
    stream_records,
)
from turfworks.sources.tables import ALL_SCHEMAS


@dataclass(frozen=True)
class SheetFormat:
    """Sheet format options. With ``quoted_blank_is_text``, "" is read as an empty string instead of null."""

    encoding: str = "utf-8"
    quoted_blank_is_text: bool = False


@dataclass(frozen=True)
class ParsedSheets:
    """Parsed sheets. ``rows`` contains ``file_name``, ``path``, ``line_no`` and the mapped columns.

    Line numbers are continuous across a sheet's part files. ``layouts`` has one row per file with the
    index of each column (``at``, negative if missing) and the file's line number ``offset``.
    """

    rows: DataFrame
    layouts: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its ``record_count`` and its sheet's rejection ``reason``, if any."""
        return self.layouts.drop("header_id", "offset", "at")

    def with_layout(self) -> DataFrame:
        """Return ``rows`` with their file's ``at`` and ``modified_at``, and the file-relative ``file_line``."""
        joined_df = lookup_join(
            self.rows,
            self.layouts.select("path", "at", "modified_at", "offset"),
            "path",
        )
        return joined_df.withColumn("file_line", col("line_no") - col("offset")).drop(
            "offset"
        )

    def digests(self) -> DataFrame:
        """Compute a ``digest`` of the mapped columns and line numbers for each ``path`` that has rows."""
        column_names = self.layouts.schema["at"].dataType.names
        row_hash = xxhash64("file_line", to_json(struct(*column_names)))
        return self.with_layout().groupBy("path").agg(bit_xor(row_hash).alias("digest"))

    def rejected(self) -> DataFrame:
        """Return the files of sheets that are missing a required column."""
        return self.files.filter(col("reason").isNotNull())

    def all_rows(self) -> DataFrame:
        """Return ``rows``, raising ``ValueError`` if any sheet was rejected."""
        if rejected_file := self.rejected().first():
            raise ValueError(f"{rejected_file.file_name} {rejected_file.reason}.")
        return self.rows


def scan_sheets(
    spark: SparkSession, folder: str, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Read the records of all sheets in a folder, including headers, for :func:`parse_sheets`."""
    return _split_into_cells(
        scan_records(spark, folder, sheet_format.encoding), sheet_format
    )


def stream_sheets(
    spark: SparkSession,
    folder: str,
    sheet_format: SheetFormat = SheetFormat(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records like :func:`scan_sheets`. Each micro-batch contains whole files."""
    return _split_into_cells(
        stream_records(spark, folder, sheet_format.encoding, files_per_batch),
        sheet_format,
    )


def parse_sheets(
    raw_df: DataFrame, header_map: Mapping[str, str], required: Iterable[str]
) -> ParsedSheets:
    """Map scanned cells to named columns, excluding sheets that are missing a required column.

    ``header_map`` maps each column name to its CSV header; the column name itself is also accepted.
    Optional columns are null for sheets that omit them.
    """
    # Each file is read sequentially by a single task, so these IDs are consecutive within a file.
    records = materialise(raw_df.withColumn("record_id", monotonically_increasing_id()))
    layouts = materialise(_infer_file_layouts(records, header_map, required))
    valid_layouts = layouts.filter(col("reason").isNull()).select(
        "path", "header_id", "offset", "at"
    )
    parsed_df = (
        lookup_join(records, valid_layouts, "path", "inner")
        .filter(col("record_id") > col("header_id"))
        .select(
            "file_name",
            "path",
            (col("offset") + col("record_id") - col("header_id")).alias("line_no"),
            *(get("cells", col("at")[name]).alias(name) for name in header_map),
        )
    )
    return ParsedSheets(parsed_df, layouts)


def import_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    header_map: Mapping[str, str],
    sheet_format: SheetFormat = SheetFormat(),
) -> tuple[DataFrame, DataFrame]:
    """Build an input table from sheets with custom headers and no row numbers.

    Nested columns are parsed as JSON. For columns not in ``header_map``, the table's first column is a row
    number ordered by file name and line, ``file_name`` is the sheet's name, ``slate_id`` is its hash, and
    the rest are null.

    Returns the table and its cast errors. Values that fail to cast are null in the table.
    """
    cell_headers = {f"cell_{column}": header for column, header in header_map.items()}
    df = parse_sheets(
        scan_sheets(spark, folder, sheet_format), cell_headers, required=cell_headers
    ).all_rows()
    schema = StructType.fromDDL(ALL_SCHEMAS[table_name])
    df = cast_to_schema(
        df,
        StructType([StructField(f"cell_{c}", schema[c].dataType) for c in header_map]),
    )
    source_exprs = {
        schema.names[0]: col("position") + 1,
        "file_name": col("file_name"),
        "slate_id": xxhash64("file_name"),
        **{column: col(f"cell_{column}") for column in header_map},
    }
    columns = (
        source_exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    numbered_df = with_ordered_group_columns(
        df.drop(CAST_ERRORS_COLUMN), [], ["file_name", "line_no"]
    )
    return numbered_df.select(*columns), get_cast_errors(
        df, "file_name", "line_no"
    ).replace(cell_headers, subset="column")


def record_offset() -> Column:
    """For a row of :attr:`ParsedSheets.files`, return the record count of its sheet's preceding part files."""
    # Sort by path length first, so that part-9 comes before part-10.
    sheet_window = Window.partitionBy("file_name").orderBy(length("path"), "path")
    return F.sum("record_count").over(sheet_window) - col("record_count")


def _split_into_cells(raw_df: DataFrame, sheet_format: SheetFormat) -> DataFrame:
    cells = record_cells()
    if not sheet_format.quoted_blank_is_text:
        cells = transform(cells, lambda cell: when(cell != "", cell))
    return raw_df.select(
        source_file_name().alias("file_name"),
        *file_version_columns(),
        cells.alias("cells"),
    )


def _infer_file_layouts(
    records: DataFrame, header_map: Mapping[str, str], required: Iterable[str]
) -> DataFrame:
    """Return each file's column indexes (``at``) and its record offset within the sheet."""

    def find_column_index(name: str) -> Column:
        matches = transform(
            "header", lambda cell: trim(cell).isin(name, header_map[name])
        )
        return (array_position(matches, True) - 1).cast("int").alias(name)

    column_indexes = col("at")
    missing_headers = concat_ws(
        ", ", *(when(column_indexes[name] < 0, header_map[name]) for name in required)
    )
    return (
        records.groupBy("file_name", "path", "modified_at")
        .agg(
            F.min("record_id").alias("header_id"),
            min_by("cells", "record_id").alias("header"),
            (count("*") - 1).alias("record_count"),
        )
        .withColumn("at", struct(*map(find_column_index, header_map)))
        .withColumn(
            "reason",
            when(missing_headers != "", concat(lit("lacks "), missing_headers)),
        )
        .withColumns(
            {
                "reason": F.max("reason").over(Window.partitionBy("file_name")),
                "offset": record_offset(),
            }
        )
        .drop("header")
    )
