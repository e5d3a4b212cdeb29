"""Exact deduplication using an extendible hash index on shared storage and only Spark expressions.

Texts are compared byte for byte after collapsing each run of ASCII whitespace to a single space. The
leading bits of a text's hash key select a *directory* slot, which points to a *bucket* of at most
``bucket_capacity`` keys. The index is range-partitioned by bucket, and therefore by key, and stores
each key with its collision *chain* of distinct texts.

A row with a unique key cannot be a duplicate, so its text is never shuffled. Only rows that share a
key add their text to the chain. They are partially aggregated before the shuffle and probe the index
with a join that Spark can split, so even a text that makes up a third of the table overloads no task.

Null and empty texts are duplicates of each other. If rows tie for the smallest id, only one is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from turfworks.llm.rows import ROW_KEY, keep_rows, select_keyed_texts
from turfworks.llm.words import collapse_whitespace
from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.plans.scratch import materialise, materialise_and_measure
from turfworks.plans.shaping import with_column_once


@dataclass(frozen=True)
class Directory:
    """Maps each ``slot`` (the leading ``depth`` bits of a key) to its ``bucket`` and ``local_depth``.

    A bucket of local depth d covers all slots with the same d-bit prefix. Its id is its first slot.
    """

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def grow(
        cls, keys: DataFrame, key_count: int, key_bits: int, bucket_capacity: int
    ) -> "Directory":
        """Build the directory that results from inserting the distinct ``keys`` into one empty bucket.

        An overflowing bucket splits on its next bit, and the directory doubles whenever a split
        exceeds the global depth. Splits are independent of insertion order, so a single histogram
        of key prefixes determines them for all depths at once.
        """
        max_depth = min((key_count // bucket_capacity).bit_length() + 1, key_bits - 1)
        while True:
            overflows = (
                _count_keys_by_prefix(keys, key_bits, max_depth)
                .filter(col("load") > bucket_capacity)
                .drop("load")
            )
            splits, max_split_depth = materialise_and_measure(
                overflows, F.max("local_depth")
            )
            if max_split_depth != max_depth or max_depth == key_bits - 1:
                break
            max_depth += 1
        depth = 0 if max_split_depth is None else max_split_depth + 1

        prefix = col("prefix")
        root = keys.sparkSession.range(0, 1, 1, 1).select(
            lit(0).alias("local_depth"), col("id").alias("prefix")
        )
        children = splits.select(
            col("local_depth") + 1, explode(array(2 * prefix, 2 * prefix + 1))
        )
        buckets = root.union(children).join(
            splits, ["local_depth", "prefix"], "left_anti"
        )
        slot_count = call_function(
            "shiftleft", lit(1).cast("long"), depth - col("local_depth")
        )
        slots = buckets.select(
            explode(sequence(prefix * slot_count, (prefix + 1) * slot_count - 1)).alias(
                "slot"
            ),
            (prefix * slot_count).alias("bucket"),
            "local_depth",
        )
        return cls(broadcast_if_small(slots), depth, key_bits)

    def route(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        with_slot = df.withColumn("slot", shiftright("key", self.key_bits - self.depth))
        return with_slot.join(self.slots, "slot").drop("slot", "local_depth")


def find_exact_duplicates(
    docs: DataFrame, bucket_capacity: int = 512, key_bits: int = 63
) -> DataFrame:
    """Assign each row to its group of exact duplicates.

    Returns the row key, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and the
    ``text_sha256`` of the whitespace-normalised text. Neither tuning parameter affects the result:
    fewer ``key_bits`` only make the collision chains longer.
    """
    if not (1 <= key_bits <= 63 and bucket_capacity >= 1):
        raise ValueError("A key has 1 to 63 bits, and a bucket holds at least one.")
    texts = with_column_once(
        select_keyed_texts(docs), "text", collapse_whitespace(col("text"))
    )
    texts = texts.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))
    key_stats, key_count = materialise_and_measure(
        texts.select("key", _owner_struct().alias("owner"))
        .groupBy("key")
        .agg(F.min("owner").alias("owner"), count("*").alias("group_size")),
        count("*"),
    )
    directory = Directory.grow(key_stats, key_count, key_bits, bucket_capacity)
    shared_keys = broadcast_if_small(key_stats.filter("group_size > 1").select("key"))
    candidates = materialise(texts.join(shared_keys, "key", "left_semi"))
    index = _write_index(key_stats.filter("group_size = 1"), candidates, directory)

    unique_entries = index.filter(~col("shared")).select(inline("chain"))
    unique_rows = unique_entries.select(
        "owner.doc_id", "owner.text_key", *_group_columns(), lit(True).alias("kept")
    )
    return unique_rows.unionByName(
        _probe_index(directory.route(candidates), index.filter("shared"))
    )


def drop_exact_duplicates(docs: DataFrame, bucket_capacity: int = 512) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id in each group."""
    return keep_rows(docs, find_exact_duplicates(docs, bucket_capacity))


def _count_keys_by_prefix(keys: DataFrame, key_bits: int, max_depth: int) -> DataFrame:
    """Count the keys per ``prefix`` at each ``local_depth`` up to ``max_depth``."""
    slot_counts = keys.groupBy(
        shiftright("key", key_bits - max_depth).alias("slot")
    ).count()
    prefix = call_function("shiftright", col("slot"), max_depth - col("local_depth"))
    return (
        slot_counts.withColumn("local_depth", explode(sequence(lit(0), lit(max_depth))))
        .groupBy("local_depth", prefix.alias("prefix"))
        .agg(F.sum("count").alias("load"))
    )


def _write_index(
    unique_keys: DataFrame, candidates: DataFrame, directory: Directory
) -> DataFrame:
    """Build and write each key's collision chain, range-partitioned by bucket and sorted by key."""
    distinct_texts = candidates.groupBy("key", "text").agg(
        F.min(_owner_struct()).alias("owner"), count("*").alias("group_size")
    )
    entries = directory.route(
        distinct_texts.unionByName(unique_keys, allowMissingColumns=True)
    )
    return materialise(
        entries.repartitionByRange("bucket")
        .groupBy("bucket", "key")
        .agg(
            collect_list(struct("owner", "group_size", "text")).alias("chain"),
            (F.sum("group_size") > 1).alias("shared"),
        )
        .sortWithinPartitions("key")
    )


def _probe_index(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Match each candidate to the chain entry with identical text and flag one row per group to keep."""
    matching_entry = F.filter("chain", lambda entry: entry.text == col("text"))
    matched = lookup_join(candidates, index, ["bucket", "key"], "inner").select(
        *ROW_KEY, inline(matching_entry)
    )
    tiebreak_window = Window.partitionBy("text_sha256", "doc_id").orderBy("text_key")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(tiebreak_window) == 1
    )
    return matched.select(*ROW_KEY, *_group_columns()).withColumn("kept", is_kept)


def _owner_struct() -> Column:
    return struct(*ROW_KEY, unhex(sha2("text", 256)).alias("digest"))


def _group_columns() -> list[Column]:
    digest = lower(F.hex("owner.digest"))
    return [
        col("owner.doc_id").alias("keep_id"),
        col("group_size"),
        digest.alias("text_sha256"),
    ]
