"""Independent DuckDB SQL reference implementations of the renumbering queries, used in tests."""

MISNAMED_DISTRICTS = """
WITH pieces AS (
    SELECT territory_id, territory_name, string_split(district, '-')[1] AS district_code,
        string_split(territory_name, '-')[1] AS town,
        string_split(territory_name, '-')[2] AS territory_code
    FROM territories WHERE object_type = 'Account Location;Lead' AND district IS NOT NULL)
SELECT * FROM pieces
WHERE district_code IN (SELECT district_code FROM pieces WHERE town <> district_code)
    AND coalesce(territory_code, '') NOT IN ('Vacant', 'CCNO')
"""

_NUMBERED = f"""
SELECT *, CASE WHEN regexp_full_match(territory_code, 'CC[0-9]{{1,9}}')
    THEN territory_code[3:]::INT END AS number
FROM ({MISNAMED_DISTRICTS})
"""

MULTI_TOWN_CODE_SETS = f"""
SELECT district_code, town, count(*) AS territory_count,
    coalesce(string_agg(number, ',' ORDER BY number), '') AS code_list,
    coalesce(array_to_string(list_sort(list_distinct(list(number))), ','), '') AS code_set
FROM ({_NUMBERED}) GROUP BY district_code, town
QUALIFY count(*) OVER (PARTITION BY district_code) > 1
"""

TERRITORY_RENUMBERING = f"""
WITH towns AS (
    SELECT *, min(number) OVER same_town AS smallest, count(*) OVER same_town AS size
    FROM ({_NUMBERED}) WHERE number IS NOT NULL
    WINDOW same_town AS (PARTITION BY district_code, town))
SELECT territory_id, district_code, territory_name AS old_name,
    district_code || printf('-CC%02d', row_number() OVER (
        PARTITION BY district_code ORDER BY smallest, size DESC, town, number, territory_id))
        AS new_name
FROM towns
"""

RENUMBERING_APPLY = f"""
SELECT *, count(*) OVER (PARTITION BY final_name) > 1 AS name_shared FROM (
    SELECT territory_id, coalesce(new_name, territory_name) AS final_name,
        coalesce(new_name <> territory_name, false) AS renamed
    FROM territories LEFT JOIN ({TERRITORY_RENUMBERING}) USING (territory_id))
"""
