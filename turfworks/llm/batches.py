"""Helpers for processing whole texts with NumPy, in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from turfworks.llm.rows import text_or_empty

CHUNK_BYTES = 2 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 1024**2


class PortableBroadcast[T]:
    """A broadcast variable pickled with its class definitions, so executors do not need this package."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        """The broadcast value, deserialised once per task."""
        return cloudpickle.loads(self._pickled.value)


def select_texts(docs: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``passthrough_cols`` and a ``text`` column sanitised for Python workers."""
    return docs.select(*passthrough_cols, _prepare_text_column(docs).alias("text"))


def pieces(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized chunks, each holding at most ``piece_bytes`` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        target_bytes = sizes.sum() // (sizes.sum() // piece_bytes + 1) + 1
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // target_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute_fn`` to the texts, returning ``passthrough_cols`` and the columns in ``output_ddl``."""
    texts = select_texts(docs, passthrough_cols)
    schema = StructType([*texts.schema.fields[:-1], *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, piece_bytes):
            yield pa.record_batch(
                [*chunk.columns[:-1], *compute_fn(chunk["text"])], names=column_names
            )

    return texts.mapInArrow(map_partition, schema)


def score_texts(docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column expression that scores each text with ``score_fn``, for use in filters."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_fn(chunk["text"])
                    for chunk in pieces([pa.record_batch({"text": texts})])
                ]
            )
        )

    return arrow_udf(score_batch, "double")(_prepare_text_column(docs))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    def per_text(self) -> list[np.ndarray]:
        """Return each text's word codes, in order."""
        return np.split(self.codes, np.cumsum(self.counts)[:-1])


def _prepare_text_column(docs: DataFrame) -> Column:
    """Return the text column as non-null, valid UTF-8.

    Also lowers the session's Arrow batch size unless it is already configured. Spark's default batches
    reach tens of megabytes, and a task holds several off-heap copies of each.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    return make_valid_utf8(text_or_empty(docs))
