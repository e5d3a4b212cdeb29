"""Territories with their skill assignments and zip mappings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    create_map,
    flatten,
    lit,
    max_by,
    posexplode,
    sort_array,
    transform,
)

from turfworks.operators.changes import append_new_export_rows
from turfworks.operators.groups import last_per_key
from turfworks.operators.joins import lookup_join
from turfworks.sources import files
from turfworks.sources.store import Run
from turfworks.sources.tables import read_table, read_tables

# CRM object lists that mark a territory and a skill, respectively, as owning locations.
LOCATION_TERRITORY = "Account Location;Lead"
LOCATION_OBJECT = "Account Location"

# The nine default skills, which a catalogue can override. The last four determine location ownership.
SKILL_CODES = [1, 2, 3, 4, 5, 6, 7, 8, 9]
BANKING, EDUCATION, GOVERNMENT, GENERAL_REP = LOCATION_SKILLS = [6, 7, 8, 9]

_TABLE_NAMES = {
    "territories": "territories",
    "skills": "territory_skills",
    "mappings": "postal_mappings",
}
_PRIMARY_KEYS = {
    "territories": ["territory_id"],
    "skills": ["territory_id", "skill_code"],
    "mappings": ["mapping_id"],
}

_MAX_CATALOGUE_ROWS = 10_000


@dataclass(frozen=True)
class SkillCatalogue:
    """Mapping from request selector codes to skill codes. By default each code maps to itself."""

    skills_by_selector: Mapping[int, Sequence[int]] = field(
        default_factory=lambda: {code: [code] for code in SKILL_CODES}
    )

    @classmethod
    def from_table(cls, df: DataFrame) -> "SkillCatalogue":
        """Build a catalogue from ``(selector_code, skill_code)`` rows, which must be few enough to collect."""
        pairs = (
            df.select("selector_code", "skill_code")
            .dropna()
            .distinct()
            .take(_MAX_CATALOGUE_ROWS + 1)
        )
        if len(pairs) > _MAX_CATALOGUE_ROWS:
            raise ValueError(
                f"A skill catalogue has at most {_MAX_CATALOGUE_ROWS} different rows."
            )
        skills_by_selector: dict[int, list[int]] = {}
        for selector, skill in sorted(pairs):
            skills_by_selector.setdefault(selector, []).append(skill)
        return cls(skills_by_selector)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SkillCatalogue":
        """Read ``skill_catalogue`` from an export folder, or return the default if it is missing."""
        if not files.exists(spark, f"{folder}/skill_catalogue.parquet"):
            return cls()
        return cls.from_table(read_table(spark, folder, "skill_catalogue"))

    @property
    def skill_codes(self) -> list[int]:
        """The sorted skill codes that every territory should have."""
        return sorted(
            {skill for skills in self.skills_by_selector.values() for skill in skills}
        )

    @property
    def selector_codes(self) -> set[int]:
        """The valid request codes: the nine in the sheet template plus any others in this catalogue."""
        return {*SKILL_CODES, *self.skills_by_selector}

    def all_skills(self) -> Column:
        """Return :attr:`skill_codes` as a literal array column."""
        return lit(self.skill_codes).cast("array<int>")

    def selected_by(self, selectors: Column) -> Column:
        """Map an array of selector codes to sorted, distinct skill codes, ignoring unmapped selectors."""
        literals = (
            lit(item)
            for code, skills in self.skills_by_selector.items()
            for item in (code, [*skills])
        )
        skill_map = create_map(*literals).cast("map<int, array<int>>")
        selected = array_compact(transform(selectors, lambda code: skill_map[code]))
        return sort_array(array_distinct(flatten(selected)))


@dataclass(frozen=True)
class TerritoryTables:
    """A consistent snapshot of the three territory tables.

    ``skills`` has one row per entry in a territory's skill list. A code may repeat, in which case
    the entry with the highest ``entry_no`` is the latest.
    """

    territories: DataFrame
    skills: DataFrame
    mappings: DataFrame
    catalogue: SkillCatalogue = field(default_factory=SkillCatalogue)

    @classmethod
    def from_export(
        cls, territories: DataFrame, mappings: DataFrame
    ) -> "TerritoryTables":
        """Explode the nested skill arrays into a separate table, dropping null skill codes."""
        skills = (
            territories.select(
                "territory_id", posexplode("skills").alias("entry_no", "entry")
            )
            .select("territory_id", "entry_no", "entry.*")
            .filter(col("skill_code").isNotNull())
        )
        return cls(territories.drop("skills"), skills, mappings)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TerritoryTables":
        """Read a snapshot from a folder of exported tables."""
        tables = cls.from_export(
            *read_tables(spark, folder, "territories", "postal_mappings")
        )
        return replace(tables, catalogue=SkillCatalogue.read(spark, folder))

    def before(self, run: Run) -> "TerritoryTables":
        """Return the run's starting snapshot: the stored rows plus any exported rows the store lacks."""

        def merge_with_stored(name: str) -> DataFrame:
            exported = getattr(self, name)
            return append_new_export_rows(
                run.before(_TABLE_NAMES[name]), exported, _PRIMARY_KEYS[name]
            ).select(*exported.columns)

        return replace(self, **{name: merge_with_stored(name) for name in _TABLE_NAMES})

    def save(self, run: Run, *names: str) -> "TerritoryTables":
        """Write the named tables and return a snapshot backed by the stored data."""
        written = run.write_all(
            {_TABLE_NAMES[name]: getattr(self, name) for name in names}
        )
        return replace(self, **{name: written[_TABLE_NAMES[name]] for name in names})

    def only(self, territory_ids: DataFrame) -> "TerritoryTables":
        """Filter territories and skills to ``territory_ids``, leaving other territories' mappings orphaned."""
        return replace(
            self,
            territories=self.territories.join(
                territory_ids, "territory_id", "left_semi"
            ),
            skills=self.skills.join(territory_ids, "territory_id", "left_semi"),
        )

    def ids_by_name(self, name_col: str) -> DataFrame:
        """Return a ``(<name_col>, territory_id)`` lookup. Duplicate names resolve to the smallest id."""
        by_name = self.territories.groupBy(col("territory_name").alias(name_col))
        return by_name.agg(F.min("territory_id").alias("territory_id"))

    def current_skills(self) -> DataFrame:
        """Return the latest entry for each territory and skill code."""
        return last_per_key(self.skills, ["territory_id", "skill_code"], ["entry_no"])

    def skill_owners(self, condition: Column) -> DataFrame:
        """Return ``(territory_id, skill_code, owner_id)`` from the latest entry matching ``condition``."""
        grouped = self.skills.filter(condition).groupBy("territory_id", "skill_code")
        return grouped.agg(max_by("owner_id", "entry_no").alias("owner_id"))

    def live_mappings(self) -> DataFrame:
        """Return the mappings that reference an existing territory."""
        return lookup_join(self.mappings, self.territories, "territory_id", "left_semi")

    def location_mappings(self) -> DataFrame:
        """Return the mappings of territories that own locations, with their ``territory_name``."""
        location_territories = self.territories.filter(
            col("object_type") == LOCATION_TERRITORY
        )
        names = location_territories.select("territory_id", "territory_name")
        return lookup_join(self.mappings, names, "territory_id", "inner")


def default_skill_columns() -> dict[str, Column]:
    """Return the column defaults for a new skill, excluding its territory, code and owner."""
    return {
        "entry_no": lit(0),
        "skill_objects": lit(LOCATION_OBJECT),
        "skill_status": lit("Active"),
    }
