"""Independent DuckDB SQL implementations of the alignment queries, used as a reference in tests."""

from turfworks.crm.sql import CURRENT_SKILLS, LOCATION_MAPPINGS

TERRITORY_IDS = "SELECT territory_name, min(territory_id) AS territory_id FROM territories GROUP BY 1"

ZIP_REQUESTS = """
SELECT seq, dropped_at, town,
    repeat('0', greatest(5 - length(trim(zip, ' ')), 0)) || trim(zip, ' ') AS padded_zip
FROM request_rows WHERE zip IS NOT NULL AND town IS NOT NULL
"""

_MATCHED_MAPPINGS = f"""
SELECT r.seq, r.town, m.mapping_id, m.territory_name
FROM (FROM ({ZIP_REQUESTS}) QUALIFY seq = max(seq) OVER (PARTITION BY padded_zip)) r
JOIN ({LOCATION_MAPPINGS}) m ON m.postal_code = r.padded_zip
WHERE m.business_unit IS DISTINCT FROM 'Fire'
"""

TERRITORY_PROVISIONING = f"""
WITH missing AS (
    SELECT DISTINCT town, string_split(town, '-')[1] AS town_code FROM ({_MATCHED_MAPPINGS})
    WHERE town NOT IN (SELECT territory_name FROM territories)
), templates AS (
    SELECT town, min(territory_id) AS template_id FROM missing JOIN territories
        ON town_code <> '' AND contains(lower(territory_name), lower(town_code))
    WHERE business_unit = 'Security' AND object_type = 'Account Location;Lead' GROUP BY town
), used AS (SELECT territory_id FROM territories UNION SELECT territory_id FROM postal_mappings)
SELECT (SELECT greatest(max(territory_id), 1000000000000000) FROM used)
        + row_number() OVER (ORDER BY town) AS territory_id,
    town AS territory_name, template_id, object_type, district, area_code, area_name,
    business_unit, sales_channel, country, local_market_code, local_market,
    'NA' AS global_region, 9 AS skill_count
FROM templates JOIN territories t ON t.territory_id = template_id
"""

PROVISIONED_IDS = f"""
{TERRITORY_IDS} UNION ALL SELECT territory_name, territory_id FROM ({TERRITORY_PROVISIONING})
"""

ZIP_MOVES = f"""
SELECT a.seq, a.mapping_id, a.town, t.territory_id
FROM ({_MATCHED_MAPPINGS}) a JOIN ({PROVISIONED_IDS}) t ON t.territory_name = a.town
WHERE a.territory_name <> a.town
"""

ZIP_ALIGNMENT = f"""
SELECT mapping_id, postal_code, territory_name AS old_territory_name,
    coalesce(town, territory_name) AS new_territory_name, town IS NOT NULL AS moved
FROM postal_mappings LEFT JOIN territories USING (territory_id)
LEFT JOIN ({ZIP_MOVES}) USING (mapping_id)
"""

ZIP_REQUEST_OUTCOMES = f"""
WITH addressed AS (
    SELECT seq, bool_and(territory_name = town) AS in_place FROM ({_MATCHED_MAPPINGS}) GROUP BY 1
), moves AS (SELECT seq, count(*) AS moves FROM ({ZIP_MOVES}) GROUP BY 1)
SELECT seq, padded_zip,
    CASE WHEN seq < max(seq) OVER (PARTITION BY padded_zip) THEN 'superseded'
        WHEN in_place IS NULL THEN 'unmapped' WHEN in_place THEN 'unchanged'
        WHEN m.moves IS NULL THEN 'no_template' ELSE 'moved' END AS outcome,
    coalesce(m.moves, 0) AS moved_count
FROM ({ZIP_REQUESTS}) LEFT JOIN addressed USING (seq) LEFT JOIN moves m USING (seq)
"""

ZIP_REQUEST_CONFLICTS = f"""
SELECT padded_zip, count(*) AS request_count, count(DISTINCT town) AS town_count,
    string_agg(DISTINCT town, '|' ORDER BY town) AS towns, arg_max(town, seq) AS final_town
FROM ({ZIP_REQUESTS}) GROUP BY padded_zip HAVING town_count > 1
"""

_SELECTORS = """
WITH lists AS (
    SELECT *, upper(skills_replace) = 'ALL' AS is_all,
        CASE WHEN regexp_full_match(skills_replace, ' *[0-9]+ *(, *[0-9]+ *)*')
            THEN [n::DOUBLE FOR n IN string_split(skills_replace, ',')] END AS listed,
        CASE WHEN regexp_full_match(except_codes, ' *[0-9]+ *(, *[0-9]+ *)*')
            THEN [n::DOUBLE FOR n IN string_split(except_codes, ',')] ELSE [] END AS excepted
    FROM request_rows WHERE territory IS NOT NULL
), kinds AS (
    SELECT *, CASE WHEN is_all OR (list_min(listed) >= 1 AND list_max(listed) <= 9) THEN 'skills'
        WHEN listed = [10] THEN 'manager' ELSE 'invalid' END AS selector_kind
    FROM lists)
SELECT seq, territory, employee_add, selector_kind,
    [code FOR code IN range(1, 10) IF selector_kind = 'skills'
        AND CASE WHEN is_all THEN NOT list_contains(excepted, code)
            ELSE list_contains(listed, code) END] AS codes
FROM kinds
"""

SKILL_SELECTOR_EXPANSION = f"""
SELECT seq, selector_kind, coalesce(array_to_string(codes, ','), '') AS skill_codes,
    coalesce(list_max(codes) >= 6, false) AS triggers_realignment
FROM ({_SELECTORS})
"""

# Requires the enclosing statement to define the `territory_ids` relation.
VALIDATED_REQUESTS = f"""
SELECT s.*, t.territory_id,
    CASE WHEN t.territory_id IS NULL THEN 'unknown_territory'
        WHEN u.user_id IS NULL THEN 'unknown_employee'
        WHEN selector_kind = 'invalid' THEN 'bad_selector'
        WHEN selector_kind = 'manager' THEN 'manager_change' ELSE 'skill_change' END AS outcome
FROM ({_SELECTORS}) s
LEFT JOIN territory_ids t ON t.territory_name = s.territory
LEFT JOIN crm_users u ON u.user_id = s.employee_add
"""

# Requires the enclosing statement to define the `reviewed` and `old_skills` relations.
UPDATED_SKILLS = """
WITH backfill AS (
    SELECT territory_id, unnest(range(1, 10))::INT AS skill_code, owner_id FROM (
        SELECT territory_id, arg_min(employee_add, seq) AS owner_id FROM reviewed
        WHERE outcome = 'skill_change' GROUP BY territory_id)
), complete AS (
    SELECT territory_id, skill_code, owner_id, skill_objects, skill_status, false AS added
    FROM old_skills
    UNION ALL SELECT territory_id, skill_code, owner_id, 'Account Location', 'Active', true
    FROM backfill ANTI JOIN old_skills USING (territory_id, skill_code)
), chosen AS (
    SELECT territory_id, skill_code, arg_max(employee_add, seq) AS employee
    FROM (SELECT *, unnest(codes)::INT AS skill_code FROM reviewed WHERE outcome = 'skill_change')
    GROUP BY 1, 2)
SELECT territory_id, skill_code, coalesce(employee, c.owner_id) AS owner_id, skill_objects,
    skill_status, CASE WHEN added THEN 'added'
        WHEN coalesce(employee, c.owner_id) IS DISTINCT FROM c.owner_id THEN 'reassigned'
        ELSE 'kept' END AS change_kind
FROM complete c LEFT JOIN chosen USING (territory_id, skill_code)
"""

VALIDATED_REQUESTS_CTE = (
    f"WITH territory_ids AS ({TERRITORY_IDS}), reviewed AS ({VALIDATED_REQUESTS})"
)

SKILL_REQUEST_OUTCOMES = (
    f"{VALIDATED_REQUESTS_CTE} SELECT seq, territory_id, outcome FROM reviewed"
)

SKILL_UPDATE = f"""
{VALIDATED_REQUESTS_CTE}, old_skills AS ({CURRENT_SKILLS})
SELECT * EXCLUDE (skill_objects) FROM ({UPDATED_SKILLS})
"""

TERRITORY_MANAGER_CHANGE = f"""
{VALIDATED_REQUESTS_CTE}, winners AS (
    SELECT * FROM reviewed WHERE outcome = 'manager_change'
    QUALIFY seq = max(seq) OVER (PARTITION BY territory_id))
SELECT territory_id, territory_name, owner_id AS old_owner_id,
    coalesce(employee_add, owner_id) AS new_owner_id, seq AS request_seq
FROM territories LEFT JOIN winners USING (territory_id)
"""

UNKNOWN_TERRITORY_NAMES = f"""
WITH named AS (
    SELECT seq, territory AS territory_name, true AS is_skill FROM request_rows
    WHERE territory IS NOT NULL
    UNION ALL SELECT seq, town, false FROM ({ZIP_REQUESTS}))
SELECT territory_name, count(*) FILTER (is_skill) AS skill_requests,
    count(*) FILTER (NOT is_skill) AS zip_requests, min(seq) AS first_seq
FROM named ANTI JOIN territories USING (territory_name) GROUP BY territory_name
"""

REQUEST_AUDIT_LOGS = f"""
SELECT seq, 'skill' AS request_kind, strftime(dropped_at, '%Y-%m-%d_%H-%M-%S') AS run_stamp,
    territory AS territory_name, employee_add, skills_replace, except_codes,
    NULL::VARCHAR AS padded_zip
FROM request_rows WHERE territory IS NOT NULL
UNION ALL
SELECT seq, 'zip', strftime(dropped_at, '%Y-%m-%d_%H-%M-%S'), town, NULL, NULL, NULL, padded_zip
FROM ({ZIP_REQUESTS})
"""
