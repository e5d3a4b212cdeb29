"""DuckDB SQL for the flat CRM tables, shared by the SQL statements of the other packages."""

LOCATIONS = """
SELECT location_id, site.* FROM account_links WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY link_id) = 1
"""

SKILL_ENTRIES = """
SELECT territory_id, entry_no, entry.* FROM (
    SELECT territory_id, unnest(skills) AS entry, generate_subscripts(skills, 1) AS entry_no
    FROM territories)
WHERE entry.skill_code IS NOT NULL
"""

CURRENT_SKILLS = f"""
SELECT * FROM ({SKILL_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY territory_id, skill_code ORDER BY entry_no DESC) = 1
"""

LOCATION_MAPPINGS = """
SELECT m.*, t.territory_name FROM postal_mappings m JOIN territories t USING (territory_id)
WHERE t.object_type = 'Account Location;Lead'
"""

LIVE_MAPPINGS = (
    "SELECT * FROM postal_mappings SEMI JOIN territories USING (territory_id)"
)
