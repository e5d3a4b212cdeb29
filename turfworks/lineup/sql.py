"""Independent DuckDB SQL reference implementations of the lineup queries, used in tests."""

from turfworks.forecast.sql import SCORED_GAMES

AVAILABLE_PLAYERS = """
SELECT slate_id, nickname AS player_name, roster_position, salary FROM (
    SELECT * FROM slate_salaries QUALIFY seq = max(seq) OVER (PARTITION BY slate_id, nickname))
WHERE roster_position IN ('PG', 'SG', 'SF', 'PF', 'C') AND salary > 0 AND nickname IS NOT NULL
    AND injury IS DISTINCT FROM 'O'
"""

LINEUP_CANDIDATES = f"""
SELECT * FROM ({AVAILABLE_PLAYERS}) JOIN (
    SELECT player_name, avg(fantasy_pts) AS points FROM ({SCORED_GAMES})
    WHERE recency <= 10 GROUP BY player_name) USING (player_name)
"""
