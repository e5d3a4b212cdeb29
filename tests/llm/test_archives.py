"""Test ARC-to-WARC conversion and WARC reading on hand-built archives of synthetic captures."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import rows
from turfworks.llm.arc import read_arc
from turfworks.llm.arc_to_warc import convert_archives
from turfworks.llm.archive_files import ArchiveError
from turfworks.llm.warc import format_record, parse_records, read_warc, resolve_revisits

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
EDGE_CASE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\nhttp://fake 1.1.1.1 20000101000000 text/html 3\n\xff\x00"
)


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Build the records of an ARC file: the file header, then one per (url, date, body) capture."""
    entries = [
        (
            "filedesc://x.arc",
            "19960923142103",
            f"{version} 0 maker\nfield names\n".encode(),
        ),
        *captures,
    ]
    v2_fields = " 200 c0ffee - 0 x.arc" if version == 2 else ""
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(body)}\n".encode()
        + body
        + b"\n"
        for url, date, body in entries
    ]


@pytest.fixture
def source(tmp_path) -> Path:
    source_dir = tmp_path / "old crawl 100%"
    (source_dir / "nested").mkdir(parents=True)
    v1_records = arc(
        1,
        ("http://a/x y", "20020202020202", HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("-", "200303030303", HTTP_HEADER),
    )
    v2_records = arc(
        2,
        ("http://b/", "20010101010101", HTTP_HEADER + EDGE_CASE_PAYLOAD),
        *[("http://c/", "20040404", HTTP_HEADER)] * 2,
    )
    (source_dir / "x.arc").write_bytes(
        b"".join(
            [
                *v1_records,
                *arc(1, ("ftp://d/f", "20050505050505", b"z" * 3_000_000))[1:],
            ]
        )
    )
    (source_dir / "nested" / "x.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return source_dir


def test_converts_both_arc_versions_and_deduplicates_payloads(spark, source, tmp_path):
    target = str(tmp_path / "new crawl")
    manifest = convert_archives(spark, str(source), target)
    assert rows(manifest, "records", "revisits", "damage") == [
        (4, 1, None),
        (4, 2, None),
    ]
    records = (
        read_warc(spark, target)
        .filter("record_type != 'warcinfo'")
        .orderBy("date")
        .collect()
    )
    url_by_id = {record.record_id: record.url for record in records}
    assert len(url_by_id) == len(records)
    assert [
        (r.url, r.date, r.record_type, url_by_id.get(r.refers_to), r.payload_bytes)
        for r in records
    ] == [
        ("http://b/", "2001-01-01T01:01:01Z", "response", None, len(EDGE_CASE_PAYLOAD)),
        ("http://a/x%20y", "2002-02-02T02:02:02Z", "revisit", "http://b/", 0),
        ("about:blank", "2003-03-03T03:03:00Z", "response", None, 0),
        *[("http://c/", "2004-04-04T00:00:00Z", "revisit", "about:blank", 0)] * 2,
        ("ftp://d/f", "2005-05-05T05:05:05Z", "resource", None, 3_000_000),
    ]
    assert (records[0].payload, records[1].http_head) == (
        EDGE_CASE_PAYLOAD,
        HTTP_HEADER.decode(),
    )
    assert (
        records[0].payload_digest
        == records[1].payload_digest
        == f"sha1:{b32encode(sha1(EDGE_CASE_PAYLOAD).digest()).decode()}"
    )
    with pytest.raises(FileExistsError):
        convert_archives(spark, str(source), target)


def test_conversion_is_deterministic_and_respects_precedence_and_min_revisit_bytes(
    spark, source, tmp_path
):
    outputs = []
    for name in ("one", "two"):
        convert_archives(
            spark, str(source), str(tmp_path / name), col("url"), min_revisit_bytes=1
        )
        outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        )
    assert outputs[0] == outputs[1]
    resolved_df = resolve_revisits(
        read_warc(spark, str(tmp_path / "one")), "url", "payload"
    )
    assert rows(resolved_df.filter("record_type = 'revisit'"), "url", "original.*") == [
        ("http://b/", "http://a/x%20y", EDGE_CASE_PAYLOAD)
    ]
    for content in outputs[0].values():
        first_member = zlib.decompressobj(31).decompress(content)
        assert [
            fields["warc-type"] for fields, _ in parse_records(BytesIO(first_member))
        ] == ["warcinfo"]


def test_converts_corrupt_files_up_to_first_error(spark, tmp_path):
    # These files are corrupted on purpose.
    records = arc(
        1, ("dns:a", "20010101010101", b"one"), ("dns:b", "20010101010101", b"two" * 9)
    )
    corrupt_files = {
        "cut.arc": b"".join(records)[:-5],
        "cut.arc.gz": b"".join(map(gzip.compress, records))[:-20],
        "junk.arc": b"no archive at all",
        "newer.arc": b"".join(arc(3)),
        "understated.arc": b"".join(records).replace(b" 27\n", b" 20\n"),
    }
    (tmp_path / "old").mkdir()
    for name, content in corrupt_files.items():
        (tmp_path / "old" / name).write_bytes(content)
    manifest = (
        convert_archives(spark, str(tmp_path / "old"), str(tmp_path / "new"))
        .orderBy("source")
        .collect()
    )
    assert [entry.records for entry in manifest if entry.damage] == [2, 2, 0, 0, 2]
    assert read_warc(spark, str(tmp_path / "new")).count() == 6


def test_parses_arc_v2_fields():
    _, record = read_arc(
        BytesIO(b"".join(arc(2, ("http://a/", "20010101010101", b""))))
    )
    assert (record.ip, record.status, record.checksum, record.location) == (
        "192.0.2.1",
        "200",
        "c0ffee",
        None,
    )


def test_modified_warc_block_raises_archive_error():
    with pytest.raises(ArchiveError, match="not as declared"):
        list(
            parse_records(
                BytesIO(format_record({}, b"before").replace(b"before", b"after!"))
            )
        )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
