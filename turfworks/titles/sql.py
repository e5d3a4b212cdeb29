"""Independent DuckDB SQL reference implementations of the title queries, used in tests."""

TITLE_TOKENS = r"""
SELECT title_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_index, unnest(tokens) AS token
FROM (
    SELECT title_id,
        regexp_extract_all(event_title, '[,()]|[^,()\p{Z}\x09-\x0D\x85]+') AS tokens
    FROM event_titles)
"""

TITLE_WEAK_LABELS = f"""
SELECT title_id, token_index, token,
    CASE WHEN token = ',' THEN 'S' WHEN contains(artists, token) THEN 'A'
        WHEN token IN ('and', 'w/', '/W', '+', 'b2b', 'x', 'with') THEN 'S' ELSE 'I' END
        AS token_label
FROM ({TITLE_TOKENS}) JOIN event_titles USING (title_id)
"""

_SPANS = f"""
SELECT title_id, min(token_index) AS start, string_agg(token, ' ' ORDER BY token_index) AS span
FROM (
    SELECT *, token_index - row_number() OVER (PARTITION BY title_id ORDER BY token_index) AS run
    FROM ({TITLE_WEAK_LABELS}) WHERE token_label = 'A')
GROUP BY title_id, run
"""

ARTIST_SPANS = f"""
WITH names AS (
    SELECT title_id, string_agg(span, ', ' ORDER BY start) AS spans, count(*) AS span_count
    FROM ({_SPANS}) GROUP BY title_id
), kept AS (
    SELECT title_id, string_agg(token, ' ' ORDER BY token_index) AS kept_tokens
    FROM ({TITLE_WEAK_LABELS}) WHERE token_label <> 'I' GROUP BY title_id)
SELECT title_id, coalesce(spans, '') AS spans, coalesce(span_count, 0)::INT AS span_count,
    coalesce(kept_tokens, '') AS kept_tokens
FROM event_titles LEFT JOIN names USING (title_id) LEFT JOIN kept USING (title_id)
"""

ARTIST_MENTION_COUNTS = f"""
SELECT span AS artist_name, count(*) AS mention_count, count(DISTINCT title_id) AS title_count,
    count(*) FILTER (is_first) AS first_billed_count
FROM (SELECT *, start = min(start) OVER (PARTITION BY title_id) AS is_first FROM ({_SPANS}))
GROUP BY span
"""
