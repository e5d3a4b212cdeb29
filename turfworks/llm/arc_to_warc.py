"""Convert a collection of legacy ARC files to WARC, deduplicating payloads.

The first pass indexes every HTTP response by the SHA-256 of its payload. An aggregation selects the
original record for each payload, and a skew-tolerant join finds its revisits, so only small index rows
are shuffled however often a payload repeats. The second pass streams each ARC file into one WARC file.

Fields missing from ARC are synthesised. Record IDs are name-based UUIDs of the file name, ordinal, URL
and timestamp, so the output is deterministic. Dates become ISO 8601. The file description record maps
to ``warcinfo``, HTTP and DNS responses to ``response``, and the rest to ``resource``. Digests are SHA-1.

A record without a URL gets ``about:blank``, and empty payloads count as duplicates of each other. A
corrupt file is converted up to the first error, which is reported in the manifest.
"""

import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha256
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from turfworks.llm.arc import ArcRecord, read_arc
from turfworks.llm.archive_files import (
    CORRUPTION_ERRORS,
    list_archives,
    map_archives,
    open_archive,
    split_http,
    write_archive,
)
from turfworks.llm.warc import digest, format_record
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise
from turfworks.plans.shaping import repartition_by_keys
from turfworks.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = """
    uri STRING, ordinal BIGINT, record_id STRING, url STRING, date STRING, http_head STRING,
    payload_bytes BIGINT, payload_key BINARY
"""
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "target": pa.string(),
        "records": pa.int64(),
        "revisits": pa.int64(),
        "damage": pa.string(),
    }
)


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files under ``source`` to WARC files in the new or empty directory ``target``.

    Among HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with the
    lowest ``precedence`` keeps the payload and the others become revisit records. ``precedence`` is an
    expression over ``uri``, ``ordinal``, ``url``, ``date`` and ``http_head`` and defaults to the date.
    Ties are broken by file URI and ordinal.

    Returns the manifest: one row per file with ``source``, ``target``, the ``records`` and ``revisits``
    counts, and any corruption error in ``damage``.
    """
    if files.list_visible_names(spark, target):
        raise FileExistsError(target)
    archives = list_archives(spark, source, "arc")
    index = materialise(map_archives(archives, _index_responses, _INDEX_SCHEMA))
    index = index.where(col("payload_bytes") >= min_revisit_bytes)

    rank = col("date") if precedence is None else precedence
    first_record = F.min(
        struct(rank.alias("rank"), "uri", "ordinal", "record_id", "url", "date")
    )
    originals = index.groupBy("payload_key").agg(
        first_record.alias("original"), count("*").alias("copies")
    )
    revisits = (
        lookup_join(index, originals.where("copies > 1"), "payload_key", "inner")
        .where("uri != original.uri OR ordinal != original.ordinal")
        .select("uri", "ordinal", "original.record_id", "original.url", "original.date")
    )

    output_dir = files.qualify_path(spark, target).rstrip("/")
    by_file = repartition_by_keys(
        revisits.unionByName(archives, allowMissingColumns=True), "uri"
    ).groupBy("uri")
    return materialise(
        by_file.applyInArrow(
            lambda rows: _convert_file(rows, output_dir),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )


class _TolerantArcReader:
    """Yield ``(ordinal, record)`` from an ARC file until the first corruption error, stored in ``damage``."""

    def __init__(self, uri: str):
        self._uri = uri
        self.name = unquote(uri.rpartition("/")[2])
        self.records = 0
        self.damage: str | None = None

    def __iter__(self) -> Iterator[tuple[int, ArcRecord]]:
        try:
            with open_archive(self._uri) as stream:
                for record in read_arc(stream):
                    yield self.records, record
                    self.records += 1
        except CORRUPTION_ERRORS as error:
            self.damage = str(error)

    def identify(self, ordinal: int, record: ArcRecord) -> dict[str, str]:
        """Return the record's WARC ``record_id``, ``url`` and ``date``."""
        url = quote(record.url or "about:blank", punctuation)
        date = f"{record.captured_at.isoformat()}Z"
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.name} {ordinal} {url} {date}"
        )
        return {"record_id": f"<{record_uuid.urn}>", "url": url, "date": date}


def _index_responses(uri: str) -> Iterator[dict]:
    reader = _TolerantArcReader(uri)
    for ordinal, record in reader:
        http_head, payload = split_http(record.block)
        if http_head:
            record_fields = {
                "uri": uri,
                "ordinal": ordinal,
                "http_head": http_head.decode("latin-1"),
            }
            payload_fields = {
                "payload_bytes": len(payload),
                "payload_key": sha256(payload).digest(),
            }
            yield record_fields | payload_fields | reader.identify(ordinal, record)


def _convert_file(revisits: pa.Table, output_dir: str) -> pa.Table:
    """Convert the ARC file for one ``uri`` group. Rows with a non-null ``ordinal`` are its revisits."""
    uri = revisits["uri"][0].as_py()
    originals = {row["ordinal"]: row for row in revisits.drop_null().to_pylist()}
    reader = _TolerantArcReader(uri)
    # Append a hash of the URI, since files in different directories may share a name.
    stem = reader.name.removesuffix(".gz").removesuffix(".arc")
    target = (
        f"{output_dir}/{quote(stem)}-{sha256(uri.encode()).hexdigest()[:16]}.warc.gz"
    )
    write_archive(target, _generate_warc_records(reader, originals))
    return pa.table(
        [[uri], [target], [reader.records], [len(originals)], [reader.damage]],
        schema=_MANIFEST_SCHEMA,
    )


def _generate_warc_records(
    reader: _TolerantArcReader, originals: Mapping[int, dict]
) -> Iterator[bytes]:
    warcinfo_id = None
    for ordinal, record in reader:
        identity = reader.identify(ordinal, record)
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": identity["record_id"],
            "WARC-Date": identity["date"],
        }
        http_head, payload = split_http(record.block)
        if identity["url"].startswith("filedesc:") and not http_head:
            warcinfo_id = identity["record_id"]
            warcinfo_body = f"format: WARC File Format 1.1\r\ndescription: converted from {quote(reader.name)}\r\n"
            yield format_record(
                fields | {"Content-Type": "application/warc-fields"},
                warcinfo_body.encode(),
            )
            continue
        fields |= {
            "WARC-Type": (
                "response"
                if http_head or identity["url"].startswith("dns:")
                else "resource"
            ),
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-Target-URI": identity["url"],
            "WARC-IP-Address": None if record.ip == "0.0.0.0" else record.ip,
            "WARC-Payload-Digest": digest(payload),
            "ARC-Checksum": record.checksum,
            "Content-Type": (
                "application/http; msgtype=response" if http_head else record.media_type
            ),
        }
        if original := originals.get(ordinal):
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
        yield format_record(fields, http_head if original else record.block)
