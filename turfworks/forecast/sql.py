"""Independent DuckDB SQL reference implementations of the forecast queries, used in tests."""

_STATISTICS = "mins pts fgm fga fg_pct fg3m fta reb ast stl blk tov plus_minus".split()
_WINDOW_SIZES = (1, 3, 5, 10)

SCORED_GAMES = """
SELECT seq, player_name, fantasy_pts,
    row_number() OVER (PARTITION BY player_name ORDER BY seq DESC) AS recency
FROM game_logs WHERE player_name IS NOT NULL AND isfinite(fantasy_pts)
"""

_SUMS = "UNION ALL".join(f"""
    SELECT '{stat}' AS feature, count(*) AS pair_count, sum({stat} * {stat}) AS xx,
        sum({stat} * fantasy_pts) AS xy, sum(fantasy_pts * fantasy_pts) AS yy
    FROM game_logs WHERE isfinite({stat}) AND isfinite(fantasy_pts)
    """ for stat in _STATISTICS)

FEATURE_SCREEN = f"""
SELECT feature, pair_count, xy / nullif(xx, 0) AS coefficient,
    xy * xy / nullif(xx * yy, 0) AS r_squared, coalesce(r_squared > 0.5, false) AS selected
FROM ({_SUMS})
"""

_ROLLING_MEANS = ",".join(
    f"""
    CASE count(score) OVER (history ROWS {size - 1} PRECEDING) WHEN {size}
        THEN avg(score) OVER (history ROWS {size - 1} PRECEDING) END AS roll{size}"""
    for size in _WINDOW_SIZES
)

PLAYER_ROLLING_MEANS = f"""
SELECT seq, player_name, {_ROLLING_MEANS}
FROM (SELECT *, CASE WHEN isfinite(fantasy_pts) THEN fantasy_pts END AS score FROM game_logs)
WHERE player_name IS NOT NULL WINDOW history AS (PARTITION BY player_name ORDER BY seq)
"""

PLAYER_POSITIONAL_SPLIT = f"""
SELECT seq, player_name, n - recency AS game_index, n AS history_size,
    game_index >= n - floor(0.8 * n) AS overlap_train,
    game_index < n - floor(0.2 * n) AS overlap_test, game_index >= floor(0.8 * n) AS chrono_test
FROM (SELECT *, count(*) OVER (PARTITION BY player_name) AS n FROM ({SCORED_GAMES}))
"""

_LAGGED_MEANS = ", ".join(
    f"avg(fantasy_pts) OVER (history ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING) AS prev{size}"
    for size in _WINDOW_SIZES
)

_IS_COMPLETE = " AND ".join(
    f"isfinite({name})" for name in [*_STATISTICS, "fantasy_pts"]
)

FORECAST_FEATURES = f"""
SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY seq)
    > floor(0.8 * count(*) OVER (PARTITION BY player_name)) AS is_test
FROM (
    SELECT seq, player_name, fantasy_pts AS actual, {_LAGGED_MEANS}
    FROM game_logs WHERE player_name IS NOT NULL AND {_IS_COMPLETE}
    WINDOW history AS (PARTITION BY player_name ORDER BY seq)
    QUALIFY row_number() OVER history > 10)
"""

_LATEST_MEANS = ", ".join(
    f"CASE WHEN count(*) >= {size} THEN avg(fantasy_pts) FILTER (recency <= {size}) END"
    f" AS last{size}"
    for size in _WINDOW_SIZES
)

PLAYER_FORM = f"""
SELECT player_name, count(*) AS game_count, max(seq) AS last_seq, {_LATEST_MEANS}
FROM ({SCORED_GAMES}) GROUP BY player_name
"""
