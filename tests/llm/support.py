"""Small test corpora and pure-Python reference tokenizers."""

import re
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Synthetic rows: nulls, blanks, duplicate rows and ids, unusual characters, a long text and a long word.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "The same words, in the same order"),
    (4, "The same words, in the same order"),
    (4, "Another text under a used id"),
    (None, "A text that has no id"),
    (None, None),
    (-(2**63), "İSTANBUL ΟΔΟΣ É é 東京 😀 a b a\x00b \x1c <|endoftext|>"),
    (2**63 - 1, "!!! 123"),
    (5, " ".join(f"word{n * n % 40_009}" for n in range(120_000))),
    (6, "ab" * 20_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_key key kept score words spans items start row rows node component pieces names
    token count gram digest chain bucket n_words n_shingles window kind value target place a.b""".split()


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def make_corpus_with_conflicting_columns(
    spark: SparkSession, records: Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame that also has every column in `CONFLICTING_COLUMNS`."""
    return make_df(spark, DOCS_SCHEMA, records).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def in_id_order(doc_id: int | None) -> tuple[bool, int | None]:
    """Return a sort key that orders ids ascending, nulls first."""
    return doc_id is not None, doc_id


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as empty."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Lowercase ASCII letters and extract tokens of ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def fold(doc_id: int, num_folds: int) -> int:
    """Return the fold index for a document, based on the CRC32 of its id."""
    return zlib.crc32(str(doc_id).encode()) % num_folds
