"""Word shingle sets and a similarity join prefilter with no false negatives.

Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words. Shingles are stored as 64-bit hashes, so the
probability of a collision between two sets of n shingles is about n * n / 2**64.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from turfworks.llm.batches import (
    Words,
    hash_strings,
    to_list_array,
    map_texts,
    mix64,
    pieces,
    release_memory,
    select_texts,
)
from turfworks.llm.rows import ROW_KEY
from turfworks.operators.joins import broadcast_if_small
from turfworks.plans.scratch import materialise
from turfworks.plans.shaping import get_partition_count

# Approximate maximum bytes of input text per hash range. Each task processes its ranges sequentially.
_RANGE_TEXT_BYTES = 24 * 1024**2

_TEXT_SCHEMA = pa.schema(dict.fromkeys([*ROW_KEY, "n_shingles", "shared"], pa.int64()))

# Each row is either a text record or a message of packed 32-bit ``values``, with ``owners`` for the leading values.
_MESSAGE_SCHEMA = pa.schema(
    [
        *_TEXT_SCHEMA,
        ("owner", pa.int64()),
        ("range", pa.int32()),
        ("values", pa.binary()),
        ("owners", pa.binary()),
    ]
)


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's key, its sorted ``shingles`` and a 128-bit ``digest`` of the shingle set."""

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        hashes, sizes = hash_shingles(chunk, width)
        digests = [
            xxhash.xxh3_128_digest(row_hashes)
            for row_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        return [
            to_list_array(hashes.view(np.int64), sizes),
            pa.array(digests, pa.binary()),
        ]

    return map_texts(
        texts, compute_shingles, "shingles ARRAY<BIGINT>, digest BINARY", ROW_KEY
    )


def screen(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every row's key and ``n_shingles``, and the ``text_key`` of each similarity join candidate.

    A text can only reach the similarity threshold if at least that fraction of its shingles occurs in
    other rows. To count them, shingles are shuffled by hash range, packed and truncated to their low
    32 bits, and the counts are shuffled back to their source texts in the same way. Hash collisions
    can cause false positives but never false negatives.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_partition_count(texts.sparkSession)
    num_ranges = num_partitions * (
        text_bytes // (num_partitions * _RANGE_TEXT_BYTES) + 1
    )

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            yield from _partition_shingles(chunk, width, num_ranges)

    def apply_per_range(
        messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            result = func(group)
            release_memory()
            return result

        return (
            messages.repartitionById(num_partitions, "range")
            .groupBy("range")
            .applyInArrow(process_group, from_arrow_schema(schema))
        )

    texts_with_owner = texts.withColumns(
        {"doc_id": col("doc_id").cast("long"), "owner": xxhash64(*ROW_KEY)}
    )
    shingle_messages = select_texts(texts_with_owner, [*ROW_KEY, "owner"]).mapInArrow(
        emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    count_messages = apply_per_range(
        shingle_messages,
        lambda messages: _count_shared_shingles(messages, num_ranges),
        _MESSAGE_SCHEMA,
    )
    text_stats = materialise(
        apply_per_range(count_messages, _merge_shared_counts, _TEXT_SCHEMA)
    )
    meets_threshold = (
        col("shared") * threshold.denominator >= col("n_shingles") * threshold.numerator
    )
    candidates = (
        text_stats.where((col("shared") > 0) & meets_threshold)
        .select("text_key")
        .distinct()
    )
    return text_stats.drop("shared"), broadcast_if_small(candidates)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    padded_counts = words.counts + width - 1
    padded = np.zeros(padded_counts.sum() + width - 1, np.uint64)
    padded[np.flatnonzero(_prefix_mask(words.counts, padded_counts))] = hash_strings(
        words.vocabulary
    )[words.codes]

    hashes = np.zeros(padded_counts.sum(), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = hashes[_prefix_mask(counts, padded_counts)]

    for row_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        row_hashes.sort()
    row_indices = np.repeat(np.arange(len(texts)), counts)
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return hashes[is_first_occurrence], np.bincount(
        row_indices[is_first_occurrence], minlength=len(texts)
    )


def _prefix_mask(prefix_sizes: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    """Build a mask that selects the first ``prefix_sizes`` elements of each consecutive segment."""
    return np.repeat(
        np.tile([True, False], len(prefix_sizes)),
        np.column_stack([prefix_sizes, segment_sizes - prefix_sizes]).ravel(),
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values that occur more than once, and a mask of all their occurrences."""
    sorted_values = np.sort(values)
    duplicates = pc.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return duplicates.to_numpy(), pc.is_in(values, duplicates).to_numpy(
        zero_copy_only=False
    )


def _partition_shingles(
    chunk: pa.RecordBatch, width: int, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield a record per text with its partial counts, and a packed shingle message per hash range.

    A shingle duplicated within the chunk is already known to be shared. It is counted locally and
    emitted once, without an owner, so even a shingle present in every text causes no skew.
    """
    hashes, sizes = hash_shingles(chunk["text"], width)
    owners = chunk["owner"].to_numpy()
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    duplicates, is_duplicate = _find_duplicates(hashes)
    shared_counts = np.bincount(row_indices[is_duplicate], minlength=len(sizes))
    keys = {name: chunk[name] for name in ROW_KEY}
    yield _build_record_batch(
        _MESSAGE_SCHEMA,
        **keys,
        n_shingles=sizes,
        shared=shared_counts,
        owner=owners,
        range=_hash_to_range(owners, num_ranges)
    )
    distinct_hashes = np.concatenate([hashes[~is_duplicate], duplicates])
    yield _pack_messages(
        _hash_to_range(distinct_hashes, num_ranges),
        distinct_hashes,
        owners[row_indices[~is_duplicate]],
    )


def _count_shared_shingles(messages: pa.Table, num_ranges: int) -> pa.Table:
    """Emit each owner's shared shingle count for one hash range, passing text records through."""
    texts, hashes, has_owner, owners = _unpack_messages(messages)
    matched_owners, counts = np.unique(
        owners[_find_duplicates(hashes)[1][has_owner]], return_counts=True
    )
    return pa.concat_tables(
        [
            texts.cast(_MESSAGE_SCHEMA),
            pa.table(
                _pack_messages(
                    _hash_to_range(matched_owners, num_ranges), counts, matched_owners
                )
            ),
        ]
    )


def _merge_shared_counts(messages: pa.Table) -> pa.Table:
    """Return a hash range's text records with the received counts added to ``shared``."""
    texts, counts, _, owners = _unpack_messages(messages)
    unique_owners = pc.unique(texts["owner"])
    totals = np.bincount(
        pc.index_in(owners, unique_owners).to_numpy(), counts, len(unique_owners)
    ).astype(np.int64)
    shared_counts = pc.add(
        texts["shared"], pc.take(totals, pc.index_in(texts["owner"], unique_owners))
    )
    return pa.table(
        [*texts.select(_TEXT_SCHEMA.names[:-1]).columns, shared_counts],
        schema=_TEXT_SCHEMA,
    )


def _hash_to_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    return ((hashes.view(np.uint64) >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)


def _pack_messages(
    range_ids: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    sort_keys = np.sort(range_ids << 32 | np.arange(len(values)))
    offsets = np.flatnonzero(np.diff(sort_keys >> 32, prepend=-1))
    indices_by_range = np.split(sort_keys & 0xFFFFFFFF, offsets)[1:]
    return _build_record_batch(
        _MESSAGE_SCHEMA,
        range=sort_keys[offsets] >> 32,
        values=[
            values[indices].astype(np.uint32).tobytes() for indices in indices_by_range
        ],
        owners=[
            owners[indices[indices < len(owners)]].tobytes()
            for indices in indices_by_range
        ],
    )


def _unpack_messages(
    messages: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text records, all unpacked values, a mask of values that have an owner, and those owners."""
    packed_rows = messages.filter(pc.is_valid(messages["values"]))
    values, value_counts = _unpack_arrays(packed_rows["values"], np.dtype(np.uint32))
    owners, owner_counts = _unpack_arrays(packed_rows["owners"], np.dtype(np.int64))
    return (
        messages.filter(pc.is_null(messages["values"])),
        values,
        _prefix_mask(owner_counts, value_counts),
        owners,
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.binary_length(packed).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), counts


def _build_record_batch(
    schema: pa.Schema, **columns: pa.Array | np.ndarray | list
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
