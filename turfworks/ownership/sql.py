"""Independent DuckDB SQL implementations of the ownership queries, used as a reference in tests."""

from turfworks.crm.sql import (
    CURRENT_SKILLS,
    LIVE_MAPPINGS,
    LOCATION_MAPPINGS,
    LOCATIONS,
    SKILL_ENTRIES,
)
from turfworks.owner_queue.sql import WINNING_LINES

_CONTAINED_CODES = """
SELECT text, code
FROM (SELECT DISTINCT postal_code AS text, lower(postal_code) AS haystack FROM account_links)
JOIN (SELECT DISTINCT postal_code AS code, lower(postal_code) AS needle FROM postal_mappings)
    ON contains(haystack, needle)
WHERE code <> ''
"""

# Reads the relations `links`, `zips` and `skill_entries`, which the enclosing statement defines.
OWNER_DECISIONS = f"""
WITH matched AS (
    SELECT DISTINCT z.territory_id, l.location_id, l.link_id, l.site,
        coalesce(contains(l.business_type, 'Commercial'), false) AS commercial
    FROM links l JOIN ({_CONTAINED_CODES}) ON text = l.postal_code
    JOIN zips z ON z.postal_code = code
    WHERE l.location_id IS NOT NULL AND l.site.owner_id IS NOT NULL
), pairs AS (
    SELECT territory_id, location_id, site.owner_id AS old_owner_id,
        CASE site.vertical WHEN 'Banking' THEN 6 WHEN 'Education' THEN 7 WHEN 'Government' THEN 8
            WHEN 'Federal' THEN NULL ELSE 9 END AS skill_code,
        count(*) OVER pair AS link_count,
        count(*) FILTER (NOT commercial) OVER pair AS failing_count
    FROM matched WINDOW pair AS (PARTITION BY territory_id, location_id)
    QUALIFY link_id = min(link_id) OVER pair
), serving AS (
    SELECT territory_id, skill_code, owner_id AS new_owner_id FROM skill_entries
    WHERE contains(lower(skill_objects), 'account location')
    QUALIFY row_number() OVER (PARTITION BY territory_id, skill_code ORDER BY entry_no DESC) = 1
)
SELECT *, CASE WHEN failing_count > 0 THEN 'not_commercial'
    WHEN skill_code IS NULL THEN 'barred_vertical'
    WHEN new_owner_id IS NULL THEN 'no_skill_owner' END AS reason
FROM pairs LEFT JOIN serving USING (territory_id, skill_code)
"""

_DECISIONS = f"""
WITH links AS (FROM account_links), zips AS ({LIVE_MAPPINGS}), skill_entries AS ({SKILL_ENTRIES})
SELECT * FROM ({OWNER_DECISIONS})
"""

REALIGN_ALL_OWNERS = f"""
SELECT territory_id, location_id, skill_code, old_owner_id, new_owner_id
FROM ({_DECISIONS}) WHERE reason IS NULL
"""

REALIGN_CHANGED_OWNERS = (
    f"SELECT * FROM ({REALIGN_ALL_OWNERS}) WHERE old_owner_id <> new_owner_id"
)

REALIGN_AFTER_QUEUE = f"""
WITH links AS (
    SELECT l.* REPLACE (
        {{'vertical': site.vertical, 'owner_id': coalesce(new_owner_id, site.owner_id)}} AS site)
    FROM account_links l LEFT JOIN ({WINNING_LINES}) USING (location_id)
), zips AS ({LIVE_MAPPINGS}), skill_entries AS ({SKILL_ENTRIES})
SELECT territory_id, location_id, skill_code, old_owner_id, new_owner_id FROM ({OWNER_DECISIONS})
WHERE reason IS NULL AND old_owner_id <> new_owner_id
"""

REALIGN_BLOCKED_LOCATIONS = f"""
SELECT territory_id, location_id, reason, link_count, failing_count
FROM ({_DECISIONS}) WHERE reason IS NOT NULL
"""

CONTESTED_LOCATIONS = f"""
SELECT location_id, count(*) AS territory_count, count(DISTINCT new_owner_id) AS owner_count,
    string_agg(DISTINCT new_owner_id, ',' ORDER BY new_owner_id) AS owners
FROM ({REALIGN_ALL_OWNERS}) GROUP BY location_id HAVING owner_count > 1
"""

REALIGN_AND_APPLY = f"""
WITH winners AS (
    SELECT * FROM ({REALIGN_ALL_OWNERS})
    QUALIFY territory_id = max(territory_id) OVER (PARTITION BY location_id))
SELECT location_id, l.owner_id AS old_owner_id,
    coalesce(w.new_owner_id, l.owner_id) AS new_owner_id, territory_id,
    coalesce(w.new_owner_id, l.owner_id) IS DISTINCT FROM l.owner_id AS changed
FROM ({LOCATIONS}) l LEFT JOIN winners w USING (location_id)
"""

OWNER_WORKLOAD_SHIFT = f"""
WITH applied AS ({REALIGN_AND_APPLY}), holdings AS (
    SELECT old_owner_id AS owner_id, false AS is_new, changed FROM applied
    UNION ALL SELECT new_owner_id, true, changed FROM applied)
SELECT owner_id, count(*) FILTER (NOT is_new) AS locations_before,
    count(*) FILTER (is_new) AS locations_after, count(*) FILTER (is_new AND changed) AS gained,
    count(*) FILTER (NOT is_new AND changed) AS lost
FROM holdings WHERE owner_id IS NOT NULL GROUP BY owner_id
"""

LOCATION_SNAPSHOT = f"""
SELECT * FROM ({LOCATIONS}) JOIN (
    SELECT location_id, count(DISTINCT link_id) AS link_count,
        count(DISTINCT site.owner_id) AS owner_count
    FROM account_links GROUP BY location_id) USING (location_id)
"""

ZIP_REPS = f"""
SELECT m.postal_code AS zip_match, m.territory_id, s.owner_id AS territory_rep
FROM ({LOCATION_MAPPINGS}) m
LEFT JOIN ({CURRENT_SKILLS}) s ON s.territory_id = m.territory_id AND s.skill_code = 9
QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY m.postal_code)
"""

LOCATION_TERRITORY_REP = f"""
SELECT location_id, string_split(postal_code, '-')[1] AS zip_match, territory_id, territory_rep
FROM ({LOCATIONS}) LEFT JOIN ({ZIP_REPS}) r ON r.zip_match = string_split(postal_code, '-')[1]
"""

LINK_TERRITORY_MATCHES = f"""
SELECT DISTINCT link_id, mapping_id, m.postal_code AS matched_code, territory_id
FROM account_links l JOIN ({_CONTAINED_CODES}) ON text = l.postal_code
JOIN postal_mappings m ON m.postal_code = code
"""

_MATCHED_LINKS = f"SELECT * FROM ({LINK_TERRITORY_MATCHES}) SEMI JOIN territories USING (territory_id)"

UNMAPPED_POSTAL_CODES = f"""
SELECT postal_code, count(DISTINCT link_id) AS link_count,
    count(DISTINCT location_id) AS location_count
FROM account_links ANTI JOIN ({_MATCHED_LINKS}) USING (link_id)
WHERE postal_code IS NOT NULL GROUP BY postal_code
"""

EXACT_TERRITORY_REACH = f"""
SELECT territory_id, count(DISTINCT location_id) AS locations,
    count(DISTINCT account_id) AS accounts
FROM account_links JOIN ({_MATCHED_LINKS}) USING (link_id) GROUP BY territory_id
"""

TERRITORY_SKILL_COVERAGE = f"""
WITH wanted AS (SELECT territory_id, unnest(range(1, 10)) AS skill_code FROM territories)
SELECT territory_id,
    max(owner_id) FILTER (skill_code = 6) AS banking_owner,
    max(owner_id) FILTER (skill_code = 7) AS education_owner,
    max(owner_id) FILTER (skill_code = 8) AS government_owner,
    max(owner_id) FILTER (skill_code = 9) AS rep_owner,
    coalesce(string_agg(skill_code, ',' ORDER BY skill_code) FILTER (entry_no IS NULL), '')
        AS missing_codes,
    coalesce(string_agg(skill_code, ',' ORDER BY skill_code)
        FILTER (entry_no IS NOT NULL AND owner_id IS NULL), '') AS unowned_codes
FROM wanted LEFT JOIN ({CURRENT_SKILLS}) USING (territory_id, skill_code) GROUP BY territory_id
"""
