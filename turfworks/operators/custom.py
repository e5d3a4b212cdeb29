"""Extension points that apply a user-defined Python function (a rule) per value, row or group.

By default, a rule processes one value or one row (as a dict) at a time.
With ``vectorised=True`` it receives Arrow arrays or record batches, which is many times faster.

Rules should be pure functions, because tasks may be retried after an executor failure.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, to_json, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from turfworks.operators.ordered import SLICE_COLUMN, slice_oversized_groups
from turfworks.plans.shaping import repartition_by_keys

Record = dict[str, Any]
RowRule = Callable[[Record], Iterable[tuple]]
BatchRule = Callable[[pa.RecordBatch], Sequence[pa.Array]]
GroupRule = (
    Callable[[Iterator[Record]], Iterable[tuple]]
    | Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
)

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class SlicedRule:
    """A two-phase group rule that lets several tasks process an oversized group in parallel.

    ``summarise`` reduces one ordered slice of a group to one row of ``schema``, and ``combine`` merges
    these partial results, in order, into the group's result. A normal-sized group is a single slice.
    """

    summarise: GroupRule
    schema: str
    combine: GroupRule


def map_values(
    rows: DataFrame,
    rule: Callable[..., Any],
    input_cols: Sequence[str],
    output_col: str,
    result_type: str,
    vectorised: bool = False,
) -> DataFrame:
    """Add ``output_col`` by applying ``rule`` to ``input_cols``. A non-vectorised rule gets nulls as ``None``."""

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return rule(*arrays)

    rule_udf = (
        arrow_udf(apply_to_arrays, result_type)
        if vectorised
        else udf(rule, result_type, useArrow=True)
    )
    return rows.withColumn(output_col, rule_udf(*input_cols))


def expand_rows(
    rows: DataFrame, rule: RowRule | BatchRule, schema: str, vectorised: bool = False
) -> DataFrame:
    """Flat-map rows to ``schema``. The rule returns tuples per row, or column arrays per batch if vectorised."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vectorised:
            return (
                pa.record_batch(list(rule(batch)), schema=arrow_schema)
                for batch in batches
            )
        return _to_batches(
            (output_row for row in iter_records(batches) for output_row in rule(row)),
            arrow_schema,
        )

    return rows.mapInArrow(expand_batches, output_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: GroupRule | SlicedRule,
    schema: str,
    vectorised: bool = False,
) -> DataFrame:
    """Apply the rule to each group and return the key columns followed by the ``schema`` columns.

    Each group is sorted by ``order`` and streamed to the rule as rows or batches, so it need not fit in
    memory. A single task still processes the whole group, unless the rule is a :class:`SlicedRule`.
    """
    apply_rule = partial(_apply_per_group, vectorised=vectorised)
    if not isinstance(rule, SlicedRule):
        return apply_rule(rows, keys, order, rule, schema)
    groups = slice_oversized_groups(rows, keys, order)
    slices_df = groups.whole.withColumn(SLICE_COLUMN, lit(0))
    if groups.sliced is not None:
        slices_df = slices_df.unionByName(groups.sliced)
    summaries_df = apply_rule(
        slices_df, [*keys, SLICE_COLUMN], order, rule.summarise, rule.schema
    )
    return apply_rule(summaries_df, keys, [SLICE_COLUMN], rule.combine, schema)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield each row of the record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def _apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: GroupRule,
    schema: str,
    vectorised: bool,
) -> DataFrame:
    key_fields = [rows.schema[key] for key in keys]
    output_schema = StructType([*key_fields, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, keyed_batches in groupby(_split_batches_by_key(batches), itemgetter(0)):
            group_batches = (batch for _, batch in keyed_batches)
            first_batch = next(group_batches)
            key = [first_batch[name][0].as_py() for name in keys]
            group = chain([first_batch], group_batches)
            for output_row in rule(group if vectorised else iter_records(group)):
                yield (*key, *output_row)

    # Serialise keys to JSON so nulls and NaNs group as they do in Spark. Adding zero normalises -0.0 to 0.0.
    key_exprs = (
        col(f.name) + 0 if isinstance(f.dataType, FloatType | DoubleType) else f.name
        for f in key_fields
    )
    timestamp_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return (
        repartition_by_keys(rows, *keys)
        .sortWithinPartitions(*keys, *order)
        .withColumn(
            "_key",
            to_json(struct(*key_exprs), {**timestamp_options, "timeZone": "UTC"}),
        )
        .mapInArrow(
            lambda batches: _to_batches(process_partition(batches), arrow_schema),
            output_schema,
        )
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches wherever ``_key`` changes, yielding ``(key, batch)`` pairs."""
    for batch in batches:
        key_runs = pc.run_end_encode(batch["_key"])
        rows = batch.drop_columns("_key")
        for key, (start, end) in zip(
            key_runs.values.to_pylist(), pairwise([0, *key_runs.run_ends.to_pylist()])
        ):
            yield key, rows.slice(start, end - start)


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)
