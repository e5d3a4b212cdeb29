"""Column expressions for ZIP codes and territory codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    trim,
)

ZIP_LENGTH = 5

# Territory names have the format <town>-CC<number>.
CODE_PREFIX = "CC"


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates longer strings."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def padded_zip(cell: Column | str) -> Column:
    """Trim a manually entered ZIP code and restore the leading zeros that spreadsheets drop."""
    return zero_pad(trim(cell), ZIP_LENGTH)


def code_number(code: Column | str) -> Column:
    """Extract the number from a territory code, e.g. 7 from 'CC07' or 'CC7'.

    Return null unless the code is the prefix followed by one to nine ASCII digits.
    """
    return regexp_extract(code, rf"\A{CODE_PREFIX}([0-9]{{1,9}})\z", 1).try_cast("int")


def territory_name(town: Column | str, number: Column) -> Column:
    """Format a territory name, e.g. '<town>-CC07' for 7 and '<town>-CC100' for 100."""
    return concat(town, lit(f"-{CODE_PREFIX}"), zero_pad(number.cast("string"), 2))
