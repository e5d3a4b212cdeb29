"""Read and write CSV files with headers, preserving quotes, commas, newlines and surrounding whitespace.

A *drop* is a delivery to a watched folder: either one CSV file or, for large deliveries, a folder of
part files, each with a header, that Spark reads in parallel. Such a folder is named ``<name>.csv``
or, following Hive-style partitioning, ``file_name=<name>``.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from turfworks.sources.cells import fail_on_cast_errors, cast_to_schema
from turfworks.sources.tables import build_stream_options

# Maps Python codec names to the charset names Spark accepts.
_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}

# RFC 4180 quoting. Without charToEscapeQuoteEscaping, the reader drops NULs from quoted cells.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads both an empty cell and "" as null unless nullValue is set to something else. These two
# code points are reserved as Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1"

_FILE_LOOKUP_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,CSV,Csv,csv.gz,csv.bz2}",
}

# Spark's partition folder prefix and its placeholder for an empty partition value.
_PARTITION_PREFIX = "file_name="
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark populates this column with the raw text of each record that does not match the schema.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_RECORD_SCHEMA = f"only_cell STRING, {_CORRUPT_RECORD_COLUMN} STRING"
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class CsvFormat:
    """CSV file format options.

    ``line_breaks`` allows multiline cells, which makes files non-splittable: each is read by a single task.
    """

    encoding: str = "utf-8"
    line_breaks: bool = True


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a ``.csv`` file, or all CSV files under a folder, compressed or not. Empty files are skipped.

    A header that does not match the schema raises an error instead of silently misaligning columns.
    Values that cannot be cast to their column's type also raise an error.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return fail_on_cast_errors(
        cast_to_schema(read_text_cells(spark, path, schema.names, csv_format), schema)
    )


def read_text_cells(
    spark: SparkSession, path: str, column_names: Sequence[str], csv_format: CsvFormat
) -> DataFrame:
    """Read all columns as strings, validating file headers against ``column_names``."""
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return (
        spark.read.schema(schema)
        .options(**_build_read_options(csv_format, header=True))
        .csv(path, enforceSchema=False)
    )


def read_headers(spark: SparkSession, path: str, csv_format: CsvFormat) -> list[str]:
    """Return the header of one of the files, or an empty list if all files are empty."""
    first_row = (
        scan_records(spark, path, csv_format.encoding).select(record_cells()).first()
    )
    return first_row[0] if first_row else []


def scan_records(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read raw records with any number of columns, including headers, for :func:`record_cells`."""
    return (
        spark.read.schema(_RECORD_SCHEMA)
        .options(**_build_read_options(CsvFormat(encoding), False))
        .csv(path)
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    encoding: str = "utf-8",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records like :func:`scan_records`, reading each file once. A malformed file cannot block others."""
    options = {
        **_build_read_options(CsvFormat(encoding), header=False),
        **build_stream_options(files_per_batch),
    }
    return spark.readStream.schema(_RECORD_SCHEMA).options(**options).csv(folder)


def record_text() -> Column:
    """Return the raw text of a scanned record."""
    return coalesce(
        regexp_replace(_CORRUPT_RECORD_COLUMN, r"\A[\r\n\ufeff]+|[\r\n]+\z", ""),
        "only_cell",
    )


def record_cells() -> Column:
    """Split a scanned record into an array of cells. An empty cell is null; a quoted "" is an empty string."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(
            cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), unescaped
        ).when(cell != "", cell)

    cells = regexp_extract_all(
        concat(lit(","), record_text()),
        lit(rf",({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)"),
        1,
    )
    return when(col(_CORRUPT_RECORD_COLUMN).isNull(), array("only_cell")).otherwise(
        transform(cells, unquote)
    )


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`file_version_columns` for each non-empty CSV file under a folder, without opening any."""
    files_df = (
        spark.read.format("binaryFile").options(**_FILE_LOOKUP_OPTIONS).load(folder)
    )
    return files_df.filter(col("length") > 0).select(*file_version_columns())


def write_csv(
    df: DataFrame,
    folder: str,
    encoding: str = "utf-8",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame to a new folder as CSV part files with headers."""
    df.write.partitionBy(*partition_by).options(**_WRITE_OPTIONS).csv(
        folder, encoding=_resolve_charset(encoding)
    )


def file_version_columns() -> list[Column]:
    """Return the ``path`` and ``modified_at`` metadata columns of a scanned row's source file."""
    metadata = col("_metadata")
    return [
        metadata.file_path.alias("path"),
        metadata.file_modification_time.alias("modified_at"),
    ]


def source_file_name() -> Column:
    """Derive the drop name from a scanned row's source file path."""
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    file_name = substring_index("_metadata.file_path", "/", -1)
    # Partition values are percent-encoded twice: once in the folder name and again in the path.
    partition_value = _percent_decode(
        _percent_decode(substr(folder_name, lit(len(_PARTITION_PREFIX) + 1)))
    )
    return (
        when(folder_name == _PARTITION_PREFIX + _EMPTY_PARTITION, "")
        .when(folder_name.startswith(_PARTITION_PREFIX), partition_value)
        .when(folder_name.endswith(".csv"), _percent_decode(folder_name))
        .otherwise(_percent_decode(file_name))
    )


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path without converting '+' to a space."""
    return try_url_decode(replace(path, lit("+"), lit("%2B")))


def _build_read_options(csv_format: CsvFormat, header: bool) -> dict[str, str]:
    return {
        **_DIALECT,
        **_FILE_LOOKUP_OPTIONS,
        "header": str(header),
        "encoding": _resolve_charset(csv_format.encoding),
        "multiLine": str(csv_format.line_breaks),
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "nullValue": _NULL_SENTINEL,
    }


def _resolve_charset(encoding: str) -> str:
    return _CHARSETS.get(codecs.lookup(encoding).name, encoding)
