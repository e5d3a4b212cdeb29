"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turfworks.crm.territories import LOCATION_TERRITORY, TerritoryTables
from turfworks.operators.joins import BROADCAST_BYTES_CONF
from turfworks.operators.ordered import MAX_UNSLICED_ROWS_CONF
from turfworks.sources.tables import SCHEMAS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONF: "-1",
    MAX_UNSLICED_ROWS_CONF: "8",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, records), SCHEMAS[name])


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def write_tables(folder: Path, **records: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(folder: str, name: str) -> list[dict]:
    """Read an exported Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def territory(
    territory_id: int, name: str, owners: Mapping[int, str] | None = None, **fields
) -> dict:
    """Build a location territory record whose skills all cover locations. `owners` maps skill code to owner ID."""
    skills = [
        {
            "skill_code": skill_code,
            "owner_id": owner_id,
            "skill_objects": LOCATION_TERRITORY,
            "skill_status": "Active",
        }
        for skill_code, owner_id in (owners or {}).items()
    ]
    return {
        "territory_id": territory_id,
        "territory_name": name,
        "owner_id": "boss",
        "object_type": LOCATION_TERRITORY,
        "business_unit": "Security",
        "skills": skills,
        **fields,
    }


def mappings(zips: Iterable[tuple[str, int]]) -> list[dict]:
    """Build postal mapping records from (ZIP code, territory ID) pairs, with mapping IDs starting at 1."""
    return [
        {
            "mapping_id": mapping_id,
            "postal_code": postal_code,
            "territory_id": territory_id,
        }
        for mapping_id, (postal_code, territory_id) in enumerate(zips, 1)
    ]


def make_territory_tables(
    spark: SparkSession,
    territories: Iterable[dict],
    zips: Iterable[tuple[str, int]] = (),
) -> TerritoryTables:
    """Build TerritoryTables from territory records and (ZIP code, territory ID) pairs."""
    return TerritoryTables.from_export(
        table(spark, "territories", territories),
        table(spark, "postal_mappings", mappings(zips)),
    )


def make_link(
    link_id: int,
    location_id: int,
    code: str,
    owner: str | None,
    vertical: str | None = None,
    **fields,
) -> dict:
    """Build a commercial account link record, using `code` as the postal code of both the link and its site."""
    return {
        "link_id": link_id,
        "location_id": location_id,
        "postal_code": code,
        "business_type": "Commercial",
        "site": {"postal_code": code, "owner_id": owner, "vertical": vertical},
        **fields,
    }


def users(spark: SparkSession, *user_ids: str) -> DataFrame:
    """Create a CRM users DataFrame containing only the given user IDs."""
    return table(spark, "crm_users", ({"user_id": user_id} for user_id in user_ids))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{round(value, 4) + 0.0}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    collected = [tuple(row) for row in selected_df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> list[tuple]:
    """Assert that the DataFrame's columns and rows match the DuckDB query, and return the expected rows."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    assert_same_rows(df.collect(), expected)
    return expected


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
