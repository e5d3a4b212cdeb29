"""Detect license statements in text using prioritized regex rules.

A keyword prefilter selects the rules to run on each text. When matches overlap, any match contained in
another is suppressed ("General Public License" inside "Lesser General Public License"), and remaining
conflicts are resolved in favor of the rule listed first.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Positions
are zero-based word offsets. The scan requires no shuffle. Null or empty text has no words and no findings.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from turfworks.llm.batches import map_texts
from turfworks.llm.license_rules import RULE_TIERS

_FINDINGS = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, priority: BIGINT, label: STRING, confidence: DOUBLE>>"
_FINDING = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "priority": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
    }
)
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Finding(NamedTuple):
    """A rule match over the word range ``[start, end)``. Priority 0 is the highest."""

    start: int
    end: int
    priority: int
    label: str
    confidence: float


@dataclass(frozen=True)
class Rule:
    """A regex over words joined by single spaces, applied only to texts containing one of its keywords."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float

    @classmethod
    def for_phrase(cls, phrase: str, label: str) -> "Rule":
        """Build a rule that matches the normalized phrase exactly, using its longest word as the keyword."""
        words = [word.decode() for word in _tokenize(phrase.encode())]
        return cls(label, (max(words, key=len),), re.escape(" ".join(words)), 1.0)


def load_default_rules() -> list[Rule]:
    """Parse the rules in :mod:`turfworks.llm.license_rules` and return them in priority order."""
    return [
        Rule(label, tuple(keywords.split(",")), pattern, confidence)
        for confidence, table in RULE_TIERS
        for label, keywords, pattern in (
            line.split(maxsplit=2) for line in table.strip().splitlines()
        )
    ]


class RuleSet:
    """Compiled rules in priority order, indexed by keyword for prefiltering."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for priority, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(priority)
        self._keywords = frozenset(self._gated)
        # Wrap each pattern in a lookahead so that overlapping matches are also found.
        self._patterns = [
            re.compile(f" (?=({rule.pattern}) )".encode()) for rule in rules
        ]

    def matches(self, words: list[bytes]) -> Iterator[Finding]:
        """Yield a finding for every rule match, including overlapping matches."""
        candidates = {
            priority
            for keyword in self._keywords.intersection(words)
            for priority in self._gated[keyword]
        }
        text = b" ".join([b"", *words, b""]) if candidates else b""
        for priority in candidates:
            rule = self._rules[priority]
            start = 0
            byte_offset = 0
            for match in self._patterns[priority].finditer(text):
                start = start + text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield Finding(
                    start,
                    start + match[1].count(b" ") + 1,
                    priority,
                    rule.label,
                    rule.confidence,
                )


def resolve_overlaps(findings: Iterable[Finding]) -> list[Finding]:
    """Drop nested findings, resolve remaining overlaps by priority, and return the result in text order."""
    outermost, max_end = [], 0
    for finding in sorted(
        findings, key=lambda match: (match.start, -match.end, match.priority)
    ):
        if finding.end > max_end:
            outermost.append(finding)
            max_end = finding.end
    resolved, covered_positions = [], set()
    for finding in sorted(outermost, key=lambda match: match.priority):
        if covered_positions.isdisjoint(span := range(finding.start, finding.end)):
            resolved.append(finding)
            covered_positions.update(span)
    return sorted(resolved)


def scan_licenses(
    docs: DataFrame,
    watched_phrases: Mapping[str, str] | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, resolved ``findings`` and ``watched`` phrase matches per document.

    ``watched_phrases`` maps phrases to labels. Their matches bypass overlap resolution: they are always
    reported and never suppress other findings. Both arrays hold :class:`Finding` records in text order.
    """
    watch_rules = [
        Rule.for_phrase(phrase, label)
        for phrase, label in (watched_phrases or {}).items()
    ]
    rule_set = RuleSet(
        [*watch_rules, *(load_default_rules() if rules is None else rules)]
    )

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        n_words, findings, watched = [], [], []
        for words in map(_tokenize, texts.cast(pa.large_binary()).to_pylist()):
            matches = sorted(rule_set.matches(words))
            n_words.append(len(words))
            findings.append(
                resolve_overlaps(
                    match for match in matches if match.priority >= len(watch_rules)
                )
            )
            watched.append(
                [match for match in matches if match.priority < len(watch_rules)]
            )
        return [
            pa.array(n_words, pa.int64()),
            *(pa.array(col, pa.list_(_FINDING)) for col in (findings, watched)),
        ]

    return map_texts(
        docs, scan_batch, f"n_words BIGINT, findings {_FINDINGS}, watched {_FINDINGS}"
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()
