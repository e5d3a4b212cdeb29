"""Schemas and readers for the exported input tables: ``<name>.parquet`` files or folders under one root."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.sources import files

SCHEMAS = {
    "territories": """
        territory_id BIGINT, territory_name STRING, owner_id STRING, object_type STRING,
        district STRING, area_code STRING, area_name STRING, business_unit STRING,
        sales_channel STRING, country STRING, local_market_code STRING, local_market STRING,
        global_region STRING,
        skills ARRAY<STRUCT<
            skill_code: INT, owner_id: STRING, skill_objects: STRING, skill_status: STRING>>
    """,
    "postal_mappings": """
        mapping_id BIGINT, postal_code STRING, territory_id BIGINT, business_unit STRING
    """,
    "account_links": """
        link_id BIGINT, account_id STRING, billing_id BIGINT, location_id BIGINT,
        postal_code STRING, business_type STRING, national_number STRING,
        site STRUCT<
            site_name: STRING, postal_code: STRING, owner_id: STRING, vertical: STRING,
            sub_vertical: STRING>
    """,
    "request_rows": """
        seq BIGINT, file_name STRING, dropped_at TIMESTAMP_NTZ, territory STRING,
        employee_add STRING, skills_replace STRING, except_codes STRING, legend_code STRING,
        legend_skill STRING, zip STRING, town STRING
    """,
    "owner_queue": """
        seq BIGINT, file_name STRING, queued_at TIMESTAMP_NTZ, location_id BIGINT, owner_id STRING
    """,
    "crm_users": """
        user_id STRING, job_title STRING, role_name STRING, manager_id STRING, is_active BOOLEAN,
        company STRING, team_accounts ARRAY<STRING>
    """,
    "role_edges": "seq BIGINT, child_role STRING, parent_role STRING",
    "field_mappings": """
        line_no BIGINT, source_object STRING, source_field STRING, source_type STRING,
        in_layout STRING, decision STRING, target_object STRING, target_field STRING,
        target_type STRING, picklist ARRAY<STRUCT<old_value: STRING, new_value: STRING>>
    """,
    "migration_records": """
        record_id BIGINT, crm_side STRING, object_name STRING, legacy_id BIGINT,
        loaded_at TIMESTAMP_NTZ, payload STRING
    """,
    "game_logs": """
        seq BIGINT, player_name STRING, team STRING, game_date DATE, mins DOUBLE, pts DOUBLE,
        fgm DOUBLE, fga DOUBLE, fg_pct DOUBLE, fg3m DOUBLE, fta DOUBLE, reb DOUBLE, ast DOUBLE,
        stl DOUBLE, blk DOUBLE, tov DOUBLE, plus_minus DOUBLE, fantasy_pts DOUBLE
    """,
    "slate_salaries": """
        seq BIGINT, slate_id BIGINT, nickname STRING, roster_position STRING, salary INT,
        team STRING, injury STRING
    """,
    "event_titles": "title_id BIGINT, event_title STRING, artists STRING",
}

# All supported input tables: those above, plus optional tables that only some jobs use.
ALL_SCHEMAS = {
    **SCHEMAS,
    "skill_catalogue": "selector_code INT, skill_code INT",
    "sheet_hand_ins": "file_name STRING, handed_in_at TIMESTAMP_NTZ",
    "allowed_values": "crm_side STRING, object_name STRING, field_name STRING, field_value STRING",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read multiple exported tables in the given order."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an exported table as a stream that processes each file once."""
    path = f"{folder}/{table_name}.parquet"
    if files.is_file(spark, path):
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        path = f"{folder}/{{{table_name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(**build_stream_options(files_per_batch)).parquet(path)


def build_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build the options for a file stream source.

    Micro-batch size is capped to limit reprocessing after a restart. ``maxFileAge`` is effectively
    disabled because, by default, Spark skips files modified over a week before the newest file seen.
    """
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": str(files_per_batch)}
    else:
        rate_limit = {"maxBytesPerTrigger": str(256 * 1024**3)}
    return {**rate_limit, "maxFileAge": "36500d"}
