"""Independent DuckDB SQL implementations of the queue queries, used as a reference in tests."""

from turfworks.crm.sql import LOCATIONS

QUEUE_LINES = """
SELECT DISTINCT *,
    CASE WHEN contains(file_name, 'assoc_loc') OR contains(file_name, 'SFDC') THEN 'plain'
        WHEN contains(file_name, 'reset') THEN 'reset' ELSE 'unknown' END AS file_mode
FROM owner_queue
"""

REVIEWED_LINES = f"""
SELECT q.*, l.owner_id AS first_owner_id,
    CASE WHEN file_mode = 'unknown' THEN 'unknown_file'
        WHEN q.location_id IS NULL OR u.user_id IS NULL THEN 'malformed'
        WHEN l.location_id IS NULL THEN 'not_found' END AS reason
FROM ({QUEUE_LINES}) q
LEFT JOIN crm_users u ON u.user_id = q.owner_id
LEFT JOIN ({LOCATIONS}) l ON l.location_id = q.location_id
"""

QUEUE_REJECTS = f"""
SELECT seq, file_name, location_id, owner_id, reason FROM ({REVIEWED_LINES})
WHERE reason IS NOT NULL
"""

WINNING_LINES = f"""
SELECT location_id, first_owner_id AS old_owner_id, owner_id AS new_owner_id, seq AS last_seq,
    count(*) OVER (PARTITION BY location_id) AS queued_count
FROM ({REVIEWED_LINES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY queued_at DESC, seq DESC) = 1
"""

QUEUE_NET_CHANGES = f"""
SELECT * FROM ({WINNING_LINES}) WHERE old_owner_id IS DISTINCT FROM new_owner_id
"""

LOCATION_OWNER_HISTORY = f"""
SELECT *, owner_id IS NOT DISTINCT FROM previous_owner_id AS is_noop FROM (
    SELECT seq, location_id, row_number() OVER history AS change_no, owner_id,
        coalesce(lag(owner_id) OVER history, first_owner_id) AS previous_owner_id,
        lead(owner_id) OVER history AS next_owner_id
    FROM ({REVIEWED_LINES}) WHERE reason IS NULL
    WINDOW history AS (PARTITION BY location_id ORDER BY queued_at, seq))
"""

QUEUE_OFF_PEAK_LOAD = f"""
SELECT queued_at::DATE AS queue_date, hour(queued_at) > 21 OR hour(queued_at) < 5 AS off_peak,
    count(DISTINCT file_name) AS file_count, count(*) AS change_count,
    count(*) + count(*) FILTER (file_mode = 'reset') AS write_count
FROM ({QUEUE_LINES}) WHERE file_mode <> 'unknown' GROUP BY 1, 2
"""
