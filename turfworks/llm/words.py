"""Spark expressions for text normalisation and word tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, translate

# Ranges for use inside regex character classes.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def tokenize_whitespace(text: Column) -> Column:
    """Lowercase A-Z and split the text into tokens on ASCII whitespace."""
    return regexp_extract_all(ascii_lower(text), lit(f"[^{ASCII_WHITESPACE}]+"), 0)


def tokenize_alphanumeric(text: Column) -> Column:
    """Lowercase A-Z and extract tokens made of ASCII letters, digits and non-ASCII characters."""
    return regexp_extract_all(ascii_lower(text), lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)
