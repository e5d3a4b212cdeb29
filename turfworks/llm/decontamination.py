"""Detect and remove benchmark passages in training documents, using only native Spark expressions.

The benchmark's word windows (n-grams) are hashed into a lookup table, which is broadcast if its
measured size allows. Every document window probes the table, and each hash match is verified by
comparing the words. The texts are therefore not shuffled: only the matches and one row per document
are. A benchmark too large to broadcast falls back to a shuffle join, with the same result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A document
that is null or has no words is never contaminated, and such a benchmark item matches nothing. Items
without an ID still produce matches, but are not listed in ``items``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from turfworks.functions.arrays import bind
from turfworks.llm.rows import ROW_KEY, drop_rows, select_keyed_texts, row_key_condition
from turfworks.llm.words import ASCII_SEPARATORS, tokenize_alphanumeric
from turfworks.operators.joins import broadcast_if_small
from turfworks.plans.shaping import with_column_once


@dataclass(frozen=True)
class BenchmarkWindows:
    """An index of distinct benchmark windows: ``fingerprint``, ``window`` and the ``items`` containing it.

    A fingerprint hashes all words of a full window, or the longest power-of-two prefix of a shorter
    one. This limits the probes per document word, regardless of the lengths of the short items.
    """

    table: DataFrame
    window_words: int
    probe_lengths: list[int]

    @classmethod
    def of(cls, benchmark: DataFrame, window_words: int = 13) -> "BenchmarkWindows":
        """Index a table of ``item_id`` and ``text``. An item shorter than ``window_words`` forms one window."""
        items = with_column_once(
            benchmark.select("item_id", "text"),
            "words",
            tokenize_alphanumeric(col("text")),
        )
        starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
        size = F.size("window")
        power_of_two = F.pow(lit(2), F.length(F.bin(size)) - 1).cast("int")
        table = broadcast_if_small(
            items.filter(F.size("words") > 0)
            .withColumn("start", explode(starts))
            .groupBy(F.slice("words", col("start"), window_words).alias("window"))
            .agg(collect_set(col("item_id").cast("string")).alias("items"))
            .withColumn(
                "probed", when(size == window_words, size).otherwise(power_of_two)
            )
            .withColumn("fingerprint", xxhash64(F.slice("window", 1, col("probed"))))
        )
        probe_lengths = table.agg(collect_set("probed")).first()[0]
        return cls(table, window_words, sorted(probe_lengths) or [window_words])


def find_contamination(
    docs: DataFrame, windows: BenchmarkWindows, min_percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns the row key, ``n_words``, the ``spans`` of matched words (zero-based, end-exclusive), their
    total length ``n_hit``, the sorted matching ``items``, and ``contaminated``, which is true when at
    least one word matches and the matches cover at least ``min_percent`` of the document's words.
    """
    is_sentinel = col("start") == -1
    span = struct("start", (col("start") + F.size("window")).alias("end"))
    matches = (
        _match_benchmark_windows(docs, windows)
        .filter(is_sentinel | col("window").isNotNull())
        .groupBy(*ROW_KEY, "n_words")
        .agg(
            count_if(is_sentinel).alias("headers"),
            collect_set(when(~is_sentinel, span)).alias("spans"),
            collect_set("items").alias("items"),
        )
        .withColumn("spans", _merge_spans(col("spans")))
        .withColumn(
            "n_hit",
            aggregate(
                "spans", lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
            ),
        )
    )
    row_count = (col("headers") / len(windows.probe_lengths)).cast("int")
    n_hit = col("n_hit")
    return matches.withColumn("copy", explode(sequence(lit(1), row_count))).select(
        *ROW_KEY,
        "n_words",
        "n_hit",
        "spans",
        sort_array(array_distinct(flatten("items"))).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, windows: BenchmarkWindows, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated documents from ``docs``."""
    return drop_rows(
        docs, find_contamination(docs, windows, min_percent).filter("contaminated")
    )


def remove_passages(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Remove every matched word and its trailing separators from each document's text."""
    matches = broadcast_if_small(
        find_contamination(docs, windows).filter("n_hit > 0").select(*ROW_KEY, "spans")
    )
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    text, spans = col("text"), col("spans")
    prefix = regexp_extract(text, f"^[{ASCII_SEPARATORS}]*", 0)
    words = regexp_extract_all(
        text, lit(f"[^{ASCII_SEPARATORS}]+[{ASCII_SEPARATORS}]*"), 0
    )
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.size(words))
    clean_words = bind(
        words,
        lambda arr: flatten(
            zip_with(starts, ends, lambda a, b: F.slice(arr, a + 1, b - a))
        ),
    )
    clean_text = when(spans.isNull(), text).otherwise(
        concat(prefix, array_join(clean_words, ""))
    )
    joined = packed.join(matches, row_key_condition(packed, matches), "left")
    return joined.select(col("row").withField("text", clean_text).alias("row")).select(
        "row.*"
    )


def _match_benchmark_windows(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Return a row per word position and probe length, with the verified window starting there, if any.

    Position -1 is a per-document sentinel that never matches, so one scan also reports clean documents.
    """
    texts = select_keyed_texts(docs)
    texts = with_column_once(texts, "text_key", col("text_key"))
    start = col("start")
    doc_window = when(start >= 0, F.slice("words", start + 1, windows.window_words))
    fingerprints = [
        xxhash64(
            "ahead" if length == windows.window_words else F.slice("ahead", 1, length)
        )
        for length in windows.probe_lengths
    ]
    probes = (
        with_column_once(texts, "words", tokenize_alphanumeric(col("text")))
        .withColumn("start", explode(sequence(lit(-1), F.size("words") - 1)))
        .select(
            *ROW_KEY,
            F.size("words").cast("long").alias("n_words"),
            "start",
            doc_window.alias("ahead"),
        )
        .withColumn("probe", explode(array(*fingerprints)))
    )
    words_match = F.slice("ahead", 1, F.size("window")) == col("window")
    return probes.join(
        windows.table, (col("probe") == col("fingerprint")) & words_match, "left"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        new_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        new_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = struct(
        *(sort_array(spans[field]).alias(field) for field in ("start", "end"))
    )
    return bind(
        sorted_bounds,
        lambda bounds: merge_sorted_bounds(bounds["start"], bounds["end"]),
    )
