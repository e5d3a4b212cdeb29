"""Reader for the legacy ARC format, versions 1 and 2.

A record consists of a space-delimited header line, a content block whose byte length is given by the
last header field, and a line feed. The first record is the file description. Its block starts with the
format version, which determines the header fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from turfworks.llm.archive_files import ArchiveError, read_exact_bytes

_MAX_LINE_BYTES = 16 * 1024**2

# Old crawlers left spaces in URLs and media types, so the date anchors the other fields.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<media_type>.*?)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_COMMON_FIELDS} \d+"),
    b"2": re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ \d+"
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """A capture or file description record. The last three fields are only set in version 2."""

    url: str | None
    ip: str | None
    captured_at: datetime
    media_type: str | None
    block: bytes
    status: str | None = None
    checksum: str | None = None
    location: str | None = None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield an archive's records, starting with the file description. Fields set to ``-`` become None."""
    header_pattern = None
    while raw_line := stream.readline(_MAX_LINE_BYTES):
        if not (line := raw_line.strip().decode(errors="replace")):
            continue
        block = read_exact_bytes(stream, line.rpartition(" ")[2])
        if line.startswith("filedesc:") and not block.startswith(b"HTTP/"):
            header_pattern = _HEADER_PATTERNS.get(block.partition(b" ")[0])
        elif stream.read(1) not in b"\r\n":
            raise ArchiveError(f"The record {line[:80]!r} is longer than it declares.")
        if header_pattern is None:
            raise ArchiveError("The file does not describe itself as version 1 or 2.")
        if not (match := header_pattern.fullmatch(line)):
            raise ArchiveError(f"{line[:80]!r} is not a header line of this version.")
        fields = {
            name: None if value == "-" else value
            for name, value in match.groupdict().items()
        }
        yield ArcRecord(
            captured_at=_parse_date(fields.pop("date")), block=block, **fields
        )


def _parse_date(raw_date: str) -> datetime:
    try:
        return datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:]:0<6}")
    except ValueError as error:
        raise ArchiveError(f"{raw_date} is not a date.") from error
