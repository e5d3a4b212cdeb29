"""Independent DuckDB SQL implementations of the delisting queries, used as references in tests."""

from turfworks.crm.sql import LOCATION_MAPPINGS, SKILL_ENTRIES
from turfworks.ownership.sql import OWNER_DECISIONS, ZIP_REPS

_SCOPE = """
SELECT DISTINCT link_id, account_id, billing_id, location_id, business_type,
    string_split(site.postal_code, '-')[1] AS zip_match
FROM account_links
WHERE national_number IN ('N0000001', 'N0000002')
    OR (site.owner_id = 'U000000001'
        AND regexp_matches(lower(site.site_name), 'brindlemart|quorvane'))
"""

_RECLASSIFIED = f"""
coalesce(billing_id IN (
    SELECT billing_id FROM ({_SCOPE}) WHERE business_type = 'National Account'), false)
"""

_MEMBERSHIPS = """
SELECT DISTINCT * FROM (SELECT user_id, unnest(team_accounts) AS account_id FROM crm_users)
WHERE account_id IS NOT NULL
"""

NATIONAL_ACCOUNT_DELISTING = f"""
SELECT s.*, territory_rep FROM ({_SCOPE}) s LEFT JOIN ({ZIP_REPS}) USING (zip_match)
"""

DELIST_BILLING_RECLASSIFY = f"""
SELECT billing_id, old_type, CASE WHEN reclassified THEN 'Commercial' ELSE old_type END AS new_type,
    reclassified
FROM (
    SELECT *, {_RECLASSIFIED} AS reclassified FROM (
        SELECT billing_id, arg_min_null(business_type, link_id) AS old_type FROM account_links
        WHERE billing_id IS NOT NULL GROUP BY billing_id))
"""

DELIST_TEAM_REMOVAL = (
    f"{_MEMBERSHIPS} EXCEPT SELECT 'U000000001', account_id FROM ({_SCOPE})"
)

DELIST_REALIGN = f"""
WITH links AS (
    SELECT * REPLACE (
        CASE WHEN {_RECLASSIFIED} THEN 'Commercial' ELSE business_type END AS business_type)
    FROM account_links
), zips AS (
    SELECT * FROM postal_mappings WHERE territory_id IN (
        SELECT territory_id FROM ({LOCATION_MAPPINGS}) JOIN ({_SCOPE}) ON zip_match = postal_code)
), skill_entries AS ({SKILL_ENTRIES})
SELECT territory_id, location_id, skill_code, old_owner_id, new_owner_id FROM ({OWNER_DECISIONS})
WHERE reason IS NULL AND old_owner_id <> new_owner_id
"""

DELIST_DEPARTED_MANAGERS = f"""
WITH managers AS (
    SELECT user_id, team_accounts FROM crm_users
    WHERE NOT is_active AND job_title = 'National Account Manager'
), numbers AS (
    SELECT DISTINCT user_id, national_number
    FROM ({_MEMBERSHIPS}) SEMI JOIN managers USING (user_id) JOIN account_links USING (account_id))
SELECT user_id AS manager_id, count(DISTINCT national_number) AS number_count,
    count(DISTINCT link_id) AS link_count,
    count(DISTINCT billing_id) FILTER (business_type = 'National Account') AS billing_count,
    count(DISTINCT account_id) FILTER (list_contains(team_accounts, account_id)) AS membership_count
FROM managers LEFT JOIN numbers USING (user_id) LEFT JOIN account_links USING (national_number)
GROUP BY user_id
"""

NATIONAL_ACCOUNT_PROFILE = """
WITH links AS (SELECT DISTINCT * FROM account_links WHERE national_number IS NOT NULL), owners AS (
    SELECT national_number, site.owner_id AS main_owner_id FROM links
    WHERE site.owner_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY national_number ORDER BY count(*) DESC, main_owner_id) = 1)
SELECT national_number, count(*) AS link_count, count(DISTINCT location_id) AS location_count,
    count(DISTINCT billing_id) AS billing_count,
    coalesce(string_agg(DISTINCT business_type, '|' ORDER BY business_type), '') AS business_types,
    main_owner_id
FROM links LEFT JOIN owners USING (national_number) GROUP BY national_number, main_owner_id
"""
