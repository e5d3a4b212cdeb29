"""Independent DuckDB SQL implementations of the example rules, used as a reference in tests."""

from turfworks.forecast.sql import SCORED_GAMES

PADDED_TITLES = """
SELECT title_id,
    replace(replace(replace(event_title, ',', ' , '), '(', ' ( '), ')', ' ) ') AS padded_title
FROM event_titles
"""

LISTED_ARTISTS = """
SELECT title_id, generate_subscripts(names, 1)::INT AS item_no, unnest(names) AS artist_name FROM (
    SELECT title_id,
        [trim(piece, ' ') FOR piece IN string_split(artists, ',') IF trim(piece, ' ') <> ''] AS names
    FROM event_titles)
"""

PLAYER_HIGHLIGHTS = f"""
WITH marked AS (
    SELECT *, fantasy_pts <= lag(fantasy_pts) OVER (PARTITION BY player_name ORDER BY seq) AS falls
    FROM ({SCORED_GAMES})
), runs AS (
    SELECT *, count(*) FILTER (falls) OVER (PARTITION BY player_name ORDER BY seq) AS run FROM marked)
SELECT player_name, count(*) AS game_count, max(fantasy_pts) AS best_points,
    first(seq ORDER BY fantasy_pts DESC, seq) AS best_seq, max(run_length) AS longest_rise
FROM (SELECT *, count(*) OVER (PARTITION BY player_name, run) AS run_length FROM runs)
GROUP BY player_name
"""
