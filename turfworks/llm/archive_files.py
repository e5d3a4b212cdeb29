"""Stream web archives to and from a shared file system inside Spark tasks."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_BUFFER_BYTES = 1024**2
_ROWS_PER_BATCH = 256
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class ArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers."""


# Errors raised when reading a corrupt or truncated archive. File system errors are excluded.
CORRUPTION_ERRORS = (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


def list_archives(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """List the ``uri`` of each plain or gzipped archive under ``directory``, in size-balanced partitions."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    ).load(directory)
    return files_df.select(col("_metadata.file_path").alias("uri"))


def map_archives(
    archives: DataFrame, read_fn: Callable[[str], Iterable[dict]], output_ddl: str
) -> DataFrame:
    """Apply ``read_fn`` to each archive's ``uri`` and return the rows it yields as a DataFrame."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for row in read_fn(uri)
        )
        for row_batch in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return archives.mapInArrow(read_partition, schema)


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it is gzipped."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, _BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def write_archive(
    uri: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write each record as a separate gzip member, so that readers can seek to it.

    The write is atomic: data goes to a hidden temporary file that is then renamed. Task retries are
    idempotent, since they write the same bytes to the same path.
    """
    fs, path = FileSystem.from_uri(uri)
    directory = path.rpartition("/")[0]
    fs.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, compression_level, _GZIP_WINDOW_BITS))
    fs.move(temp_path, path)


def read_exact_bytes(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly ``declared_length`` bytes. Reads are chunked because the header's length may be wrong."""
    if not (declared_length.isascii() and declared_length.isdigit()):
        raise ArchiveError(f"{declared_length[:40]!r} is not a length.")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"A record lacks {remaining} of its {declared_length} declared bytes."
        )
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (including the blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    payload_start = blank_line.end() if blank_line else len(block)
    return block[:payload_start], block[payload_start:]
