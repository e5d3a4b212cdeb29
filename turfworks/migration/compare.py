"""Join source records to their migrated target records and compare them field by field."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from turfworks.functions.numbers import decimals_equal
from turfworks.functions.text import blank_if_null
from turfworks.migration.mapping import has_rules, translate
from turfworks.migration.records import (
    DEFAULT_CUTOFF,
    is_loaded_after,
    is_readable,
    is_source,
)
from turfworks.operators.groups import rank_top_n
from turfworks.operators.joins import lookup_join

# Each system assigns its own record IDs, so this field is expected to differ.
ID_FIELD = "Id"

FIELD_PAIR_KEY = ["object_name", "source_field", "target_field"]


@dataclass(frozen=True)
class RecordComparison:
    """Compare records using ``checked`` (the output of ``check_mappings``) and its picklist ``rules``.

    Each record is projected to an array of its mapped values before the two systems are joined, so
    neither field names nor unmapped fields are shuffled, and all objects are compared in one pass.
    Null and missing values are treated as '' unless ``null_is_blank`` is disabled.
    """

    checked: DataFrame
    rules: DataFrame
    null_is_blank: bool = True

    def pair_records(
        self,
        source_records: DataFrame,
        target_records: DataFrame,
        cutoff: datetime = DEFAULT_CUTOFF,
    ) -> DataFrame:
        """Join parsed ``target_records`` loaded after the cutoff to the source rows of ``source_records``.

        Each pair has its untranslated ``source_values`` and its ``target_values``.
        """
        fields = col("fields")
        sources = self._with_field_pairs(
            source_records.filter(is_source() & is_readable())
        ).select(
            "object_name",
            col("record_id").alias("source_id"),
            transform("field_pairs", lambda pair: fields[pair.source_field]).alias(
                "source_values"
            ),
        )
        targets = self._with_field_pairs(
            target_records.filter(is_loaded_after(cutoff) & is_readable())
        ).select(
            "object_name",
            col("legacy_id").alias("source_id"),
            col("record_id").alias("target_id"),
            transform("field_pairs", lambda pair: fields[pair.target_field]).alias(
                "target_values"
            ),
        )
        return lookup_join(targets, sources, ["object_name", "source_id"], "inner")

    def compare_fields(self, pairs: DataFrame) -> DataFrame:
        """Return one row per record pair and field pair, with both values and an ``agree`` flag."""
        compared_fields = self._places().filter(col("source_field") != ID_FIELD)
        values = lookup_join(pairs, compared_fields, "object_name", "inner")
        values = values.withColumns(
            {side: get(f"{side}_values", "at") for side in ("source", "target")}
        )
        values = translate(values, self.rules, col("line_no"), col("source"), "source")
        source = self._shown(col("source"))
        target = self._shown(col("target"))
        is_number = col("source_type").eqNullSafe("number")
        return values.select(
            "object_name",
            "source_id",
            "target_id",
            "source_field",
            "target_field",
            source.alias("source_value"),
            target.alias("target_value"),
            (
                source.eqNullSafe(target) | (is_number & decimals_equal(source, target))
            ).alias("agree"),
        )

    def mismatches(self, pairs: DataFrame) -> DataFrame:
        """Return the rows of :meth:`compare_fields` whose values do not match."""
        return self.compare_fields(pairs).filter(~col("agree")).drop("agree")

    def side_by_side(
        self, pairs: DataFrame, object_name: str, labels: Mapping[str, str]
    ) -> DataFrame:
        """Return one object's record pairs with ``<label>_source`` and ``<label>_target`` per source field.

        Both columns are blank for a field without a comparable mapping.
        """
        mappings_by_field = {
            mapping.source_field: mapping
            for mapping in self._field_names
            if mapping.object_name == object_name
        }
        df = pairs.filter(col("object_name") == object_name)
        columns = []
        for field, label in labels.items():
            source = target = lit(None).cast("string")
            if mapping := mappings_by_field.get(field):
                source = get("source_values", mapping.at)
                target = get("target_values", mapping.at)
                if mapping.has_rules:
                    df = translate(
                        df,
                        self.rules,
                        lit(mapping.line_no),
                        source,
                        f"translated_{mapping.at}",
                    )
                    source = col(f"translated_{mapping.at}")
            columns += [
                self._shown(source).alias(f"{label}_source"),
                self._shown(target).alias(f"{label}_target"),
            ]
        return df.select("source_id", "target_id", *columns)

    def column_labels(self) -> dict[str, dict[str, str]]:
        """Return the :meth:`side_by_side` labels of all comparable fields, keyed by object.

        A label is the field name, suffixed with its line number if names collide case-insensitively.
        """
        name_counts = Counter(
            (mapping.object_name, mapping.source_field.lower())
            for mapping in self._field_names
        )
        labels: dict[str, dict[str, str]] = {}
        for object_name, _, line_no, field, _ in self._field_names:
            labels.setdefault(object_name, {})[field] = (
                field
                if name_counts[object_name, field.lower()] == 1
                else f"{field}_{line_no}"
            )
        return labels

    def _shown(self, value: Column) -> Column:
        return blank_if_null(value) if self.null_is_blank else value

    @cached_property
    def _field_names(self) -> list[Row]:
        """Collect only the field metadata needed to build the side-by-side columns."""
        return sorted(
            self._places()
            .select("object_name", "at", "line_no", "source_field", "has_rules")
            .collect()
        )

    def _places(self) -> DataFrame:
        """Return each comparable mapping with ``at``, its index in a record's value array."""
        indexed_pairs = self._field_pairs().select(
            "object_name", posexplode("field_pairs").alias("at", "pair")
        )
        return indexed_pairs.select("object_name", "at", "pair.*")

    def _field_pairs(self) -> DataFrame:
        """Return one row of field pairs per object. Size is bounded by the mappings, not the record count."""
        pair = struct(
            "line_no",
            "source_field",
            "target_field",
            "source_type",
            has_rules().alias("has_rules"),
        )
        by_object = self.checked.filter("comparable").groupBy("object_name")
        return by_object.agg(sort_array(collect_list(pair)).alias("field_pairs"))

    def _with_field_pairs(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._field_pairs(), "object_name")


def count_mismatches(comparisons: DataFrame) -> DataFrame:
    """Count the compared and mismatched record pairs for each field pair."""
    return comparisons.groupBy(*FIELD_PAIR_KEY).agg(
        count("*").alias("compared_count"),
        count_if(~col("agree")).alias("mismatch_count"),
    )


def worst_field_pairs(mismatches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the field pairs with the most mismatches, ranked from 1."""
    counts = mismatches.groupBy(*FIELD_PAIR_KEY).agg(count("*").alias("mismatch_count"))
    order = [desc("mismatch_count"), "object_name", "source_field"]
    return rank_top_n(counts, order, top_n, "mismatch_rank")
