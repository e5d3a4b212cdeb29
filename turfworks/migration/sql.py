"""Independent DuckDB SQL implementations of the migration queries, used as a reference in tests.

DuckDB normalises JSON numbers, so these queries assume payloads write numbers in their shortest form.
"""

_CUTOFF = "TIMESTAMP '2019-06-12 00:00:00'"

_IS_OBJECT = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"

_READABLE_RECORDS = f"SELECT * FROM migration_records WHERE {_IS_OBJECT}"

_JSON_FIELDS = f"""
SELECT record_id, crm_side, object_name, field_name, member ->> '$' AS value,
    CASE json_type(member) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS kind
FROM (
    SELECT *, payload -> ('/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS member
    FROM (SELECT *, unnest(json_keys(payload)) AS field_name FROM ({_READABLE_RECORDS})))
"""

_CHECKED_MAPPINGS = f"""
WITH present AS (SELECT DISTINCT crm_side, object_name, field_name FROM ({_JSON_FIELDS})), found AS (
    SELECT m.*, target_object AS object_name,
        EXISTS (FROM present WHERE crm_side = 'source' AND present.object_name = target_object
            AND field_name = source_field) AS in_source,
        EXISTS (FROM present WHERE crm_side = 'target' AND present.object_name = target_object
            AND field_name = target_field) AS in_target
    FROM field_mappings m
    WHERE decision = 'KEEP' AND target_object IS NOT NULL AND target_field IS NOT NULL)
SELECT *, in_source AND in_target AND line_no = max(line_no) OVER (
    PARTITION BY object_name, source_field, in_source, in_target) AS comparable
FROM found
"""

MIGRATION_SCHEMA_GAPS = f"""
SELECT line_no, object_name, source_field, target_field, in_source, in_target, comparable
FROM ({_CHECKED_MAPPINGS})
"""

_TRANSLATED_VALUES = f"""
SELECT *, CASE WHEN len(rules) > 0 THEN rules[-1].new_value ELSE old_value END AS new_value FROM (
    SELECT r.record_id, r.object_name, source_field, target_field, source_type, picklist,
        v.value AS old_value,
        [rule FOR rule IN picklist
            IF rule IS NOT NULL AND rule.old_value IS NOT DISTINCT FROM v.value] AS rules
    FROM ({_READABLE_RECORDS}) r JOIN ({_CHECKED_MAPPINGS}) c ON c.comparable AND c.object_name = r.object_name
    LEFT JOIN ({_JSON_FIELDS}) v ON v.record_id = r.record_id AND v.field_name = source_field
    WHERE r.crm_side = 'source')
"""

PICKLIST_TRANSLATION = f"""
SELECT record_id, object_name, source_field, old_value, new_value, len(rules) > 0 AS rule_applied
FROM ({_TRANSLATED_VALUES}) WHERE len(picklist) > 0
"""

PICKLIST_VALUE_COUNTS = f"""
SELECT object_name, source_field, old_value, count(*) AS record_count,
    bool_or(rule_applied) AS has_rule,
    row_number() OVER (PARTITION BY object_name, source_field ORDER BY count(*) DESC, old_value)
        AS frequency_rank
FROM ({PICKLIST_TRANSLATION}) WHERE old_value IS NOT NULL GROUP BY 1, 2, 3
"""

ALLOWED_VALUE_COUNTS = f"""
WITH rules AS (SELECT *, unnest(picklist) AS rule FROM ({_CHECKED_MAPPINGS}) WHERE comparable), declared AS (
    SELECT *, true AS allowed FROM (
        SELECT 'source' AS crm_side, object_name, source_field AS field_name, rule.old_value AS field_value
        FROM rules
        UNION SELECT 'target', object_name, target_field, rule.new_value FROM rules)
    WHERE field_value <> ''
), held AS (
    SELECT crm_side, object_name, field_name, value AS field_value, count(*) AS record_count
    FROM ({_JSON_FIELDS}) SEMI JOIN declared USING (crm_side, object_name, field_name)
    WHERE value <> '' GROUP BY ALL)
SELECT crm_side, object_name, field_name, field_value, coalesce(allowed, false) AS allowed,
    coalesce(record_count, 0) AS record_count
FROM declared FULL JOIN held USING (crm_side, object_name, field_name, field_value)
"""

_COMPARED_VALUES = f"""
SELECT *, source_value = target_value OR coalesce(
    source_type = 'number' AND regexp_full_match(source_value || target_value, '[0-9.eE+-]+')
    AND try_cast(source_value AS DECIMAL(38, 18)) = try_cast(target_value AS DECIMAL(38, 18)),
    false) AS agree
FROM (
    SELECT s.object_name, s.record_id AS source_id, t.record_id AS target_id, source_field,
        target_field, source_type, coalesce(new_value, '') AS source_value,
        coalesce(v.value, '') AS target_value
    FROM ({_TRANSLATED_VALUES}) s
    JOIN ({_READABLE_RECORDS}) t ON t.legacy_id = s.record_id AND t.object_name = s.object_name
    LEFT JOIN ({_JSON_FIELDS}) v ON v.record_id = t.record_id AND v.field_name = target_field
    WHERE t.crm_side = 'target' AND t.loaded_at > {_CUTOFF} AND source_field <> 'Id')
"""

MIGRATION_RECONCILIATION = f"""
SELECT * EXCLUDE (source_type, agree) FROM ({_COMPARED_VALUES}) WHERE NOT agree
"""

MISMATCH_COUNTS = f"""
SELECT object_name, source_field, target_field, count(*) AS compared_count,
    count(*) FILTER (NOT agree) AS mismatch_count
FROM ({_COMPARED_VALUES}) GROUP BY 1, 2, 3
"""

MIGRATION_TOP_MISMATCHES = f"""
SELECT (row_number() OVER (ORDER BY mismatch_count DESC, object_name, source_field))::INT
        AS mismatch_rank,
    object_name, source_field, target_field, mismatch_count
FROM ({MISMATCH_COUNTS}) WHERE mismatch_count > 0 QUALIFY mismatch_rank <= 10
"""

_CAMPAIGN_PIVOT_COLUMNS = ",\n    ".join(
    f"coalesce(max({side}_value) FILTER (source_field = '{field}'), '') AS {label}_{side}"
    for field, label in [
        ("Status", "status"),
        ("ActualCost", "actual_cost"),
        ("BudgetedCost", "budgeted_cost"),
        ("AmountAllOpportunities", "amount_all"),
        ("AmountWonOpportunities", "amount_won"),
    ]
    for side in ("source", "target")
)

MIGRATION_SIDE_BY_SIDE = f"""
WITH campaigns AS (SELECT * FROM ({_READABLE_RECORDS}) WHERE object_name = 'Campaign')
SELECT s.record_id AS source_id, t.record_id AS target_id,
    {_CAMPAIGN_PIVOT_COLUMNS}
FROM campaigns s JOIN campaigns t ON t.legacy_id = s.record_id
LEFT JOIN ({_COMPARED_VALUES}) c ON c.target_id = t.record_id
WHERE s.crm_side = 'source' AND t.crm_side = 'target' AND t.loaded_at > {_CUTOFF}
GROUP BY s.record_id, t.record_id
"""

MIGRATION_JSON_FLATTEN = f"""
SELECT record_id, doc IS NOT NULL AS readable, doc ->> '$.Name' AS campaign_name,
    CASE WHEN regexp_full_match(doc ->> '$.StartDate', '....-..-..')
        THEN try_cast(doc ->> '$.StartDate' AS DATE) END AS start_date,
    CASE doc ->> '$.IsActive' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
    try_cast(doc ->> '$.ActualCost' AS DECIMAL(18, 2)) AS actual_cost,
    doc ->> '$.Owner.Alias' AS owner_alias
FROM (
    SELECT record_id, CASE WHEN {_IS_OBJECT} THEN payload END AS doc FROM migration_records
    WHERE crm_side = 'source' AND object_name = 'Campaign')
"""

MIGRATION_INCREMENTAL_EXTRACT = f"""
SELECT record_id, object_name, legacy_id, loaded_at::DATE AS load_date, payload
FROM migration_records WHERE crm_side = 'target' AND loaded_at > {_CUTOFF}
"""

MIGRATION_SCHEMA_DESCRIBE = f"""
SELECT crm_side, object_name, field_name, count(*) AS record_count, count(kind) AS filled_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types
FROM ({_JSON_FIELDS}) WHERE field_name <> 'attributes' GROUP BY 1, 2, 3
"""

EXACT_DISTINCT_VALUES = f"""
SELECT crm_side, object_name, field_name, count(nullif(value, '')) AS value_count,
    count(DISTINCT nullif(value, '')) AS distinct_count
FROM ({_JSON_FIELDS}) WHERE field_name <> 'attributes' GROUP BY 1, 2, 3
"""

MIGRATION_RECORD_COVERAGE = f"""
WITH sources AS (SELECT * FROM migration_records WHERE crm_side = 'source'),
    loads AS ({MIGRATION_INCREMENTAL_EXTRACT})
SELECT s.record_id, s.object_name,
    CASE count(l.record_id) WHEN 0 THEN 'not_migrated' ELSE 'duplicated' END AS finding,
    count(l.record_id) AS copy_count
FROM sources s LEFT JOIN loads l ON l.legacy_id = s.record_id AND l.object_name = s.object_name
GROUP BY 1, 2 HAVING copy_count <> 1
UNION ALL
SELECT record_id, object_name, CASE WHEN legacy_id IS NULL THEN 'no_legacy_id' ELSE 'orphan' END, NULL
FROM loads l ANTI JOIN sources s ON l.legacy_id = s.record_id AND l.object_name = s.object_name
"""
