"""Split a frequency table into a head that is safe to broadcast and a tail without hot keys."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit


def select_most_frequent(
    counts: DataFrame, row_bytes: Column, budget_bytes: int
) -> DataFrame:
    """Return the rows with the highest ``count`` whose total ``row_bytes`` fits within the budget.

    The cutoff is a power of two, so it can be chosen from a histogram of at most 63 rows.
    """
    bit_length = length(F.bin("count"))
    histogram = sorted(
        counts.groupBy(bit_length).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in histogram)
    bins_within_budget = [
        bits
        for (bits, _), total in zip(histogram, cumulative_bytes)
        if total <= budget_bytes
    ]
    return counts.filter(
        col("count") >= 1 << (min(bins_within_budget) - 1)
        if bins_within_budget
        else lit(False)
    )
