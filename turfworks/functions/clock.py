"""Column expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    hour,
    regexp_extract,
    substring_index,
    translate,
)

# A run stamp looks like 2019-10-23_08-07-26.
STAMP_STRFTIME = "%Y-%m-%d_%H-%M-%S"
_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
_STAMP_PATTERN = r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d"

# First and last hour of the business day, inclusive.
BUSINESS_HOURS = (5, 21)


def run_stamp(timestamp: Column) -> Column:
    """Format a timestamp as a run stamp, truncating fractional seconds.

    ``date_format`` converts through the session time zone and would shift times in a DST gap.
    """
    return translate(substring_index(timestamp.cast("string"), ".", 1), " :", "_-")


def stamped_time(text: Column | str) -> Column:
    """Parse the first run stamp in a string, such as a file name. Return null if there is none."""
    stamp = regexp_extract(text, _STAMP_PATTERN, 0)
    return from_csv(
        stamp, "moment TIMESTAMP_NTZ", {"timestampNTZFormat": _STAMP_FORMAT}
    ).moment


def is_off_peak(timestamp: Column | str) -> Column:
    """Return whether the timestamp is outside business hours."""
    return ~hour(timestamp).between(*BUSINESS_HOURS)
