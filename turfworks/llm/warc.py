"""Serialise and parse WARC 1.1 records, and read folders of WARC files as DataFrames."""

from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from turfworks.llm.archive_files import (
    ArchiveError,
    list_archives,
    map_archives,
    open_archive,
    read_exact_bytes,
    split_http,
)
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise

_RECORD_END = b"\r\n\r\n"
_RECORD_SCHEMA = """
    uri STRING, ordinal BIGINT, record_id STRING, record_type STRING, url STRING, date STRING,
    refers_to STRING, payload_digest STRING, http_head STRING, payload_bytes BIGINT, payload BINARY
"""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting ``None`` headers and adding the block's digest and length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, validating lengths and SHA-1 digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"{version[:40]!r} does not start a record.")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode(errors="replace")
        block = read_exact_bytes(stream, headers.get("content-length", ""))
        expected_digest = headers.get("warc-block-digest", "")
        if stream.read(len(_RECORD_END)) != _RECORD_END or (
            expected_digest[:5] == "sha1:" and expected_digest != digest(block)
        ):
            raise ArchiveError(
                f"The block of {headers.get('warc-record-id')} is not as declared."
            )
        yield headers, block


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the WARC files under a folder, one row per record. A corrupt file fails the read.

    A revisit record has no payload; ``refers_to`` is the ``record_id`` of the record that contains it.
    """

    def read_archive(uri: str) -> Iterator[dict]:
        with open_archive(uri) as stream:
            for ordinal, (headers, block) in enumerate(parse_records(stream)):
                http_head, payload = split_http(block)
                yield {
                    "uri": uri,
                    "ordinal": ordinal,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "refers_to": headers.get("warc-refers-to"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                }

    return map_archives(
        list_archives(spark, folder, "warc"), read_archive, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns from the record that contains the payload.

    Non-revisit records resolve to themselves. A revisit whose original is missing gets null.
    """
    records = materialise(records)
    originals_by_id = records.filter("record_type != 'revisit'").groupBy(
        col("record_id").alias("_holder")
    )
    keyed_records = records.withColumn("_holder", coalesce("refers_to", "record_id"))
    return lookup_join(
        keyed_records,
        originals_by_id.agg(F.min(struct(*columns)).alias("original")),
        "_holder",
    ).drop("_holder")
