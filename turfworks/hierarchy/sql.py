"""Independent DuckDB SQL reference implementations of the hierarchy queries, used in tests."""

ROLE_PARENT_EDGES = """
SELECT child_role, arg_max(parent_role, seq) AS parent_role, max(seq) AS seq,
    count(DISTINCT parent_role) AS parent_count
FROM role_edges WHERE child_role IS NOT NULL AND parent_role IS NOT NULL GROUP BY child_role
"""

ROLE_NEIGHBOURS = f"""
WITH ends AS (
    SELECT child_role AS role_name, parent_role AS neighbour, 'parent' AS seen_as
    FROM ({ROLE_PARENT_EDGES})
    UNION ALL SELECT parent_role, child_role, 'child' FROM ({ROLE_PARENT_EDGES}))
SELECT role_name, neighbour, CASE count(*) WHEN 1 THEN min(seen_as) ELSE 'both' END AS relation
FROM ends GROUP BY role_name, neighbour
"""

_SHORTEST_PATHS = f"""
WITH RECURSIVE adjacent AS ({ROLE_NEIGHBOURS}), walks AS (
    SELECT DISTINCT role_name, [role_name] AS path FROM adjacent
    WHERE role_name = 'Global Business Admin'
    UNION ALL SELECT neighbour, list_append(path, neighbour)
    FROM walks JOIN adjacent USING (role_name) WHERE NOT list_contains(path, neighbour))
SELECT role_name, path, (len(path) - 1)::INT AS hops,
    (row_number() OVER (PARTITION BY role_name ORDER BY len(path), path))::INT AS path_no
FROM walks QUALIFY len(path) = min(len(path)) OVER (PARTITION BY role_name)
"""

ROLE_SHORTEST_PATHS = f"""
SELECT role_name, path_no, hops, array_to_string(path, ' > ') AS role_path FROM ({_SHORTEST_PATHS})
"""

MANAGER_DISTANCE = f"""
SELECT u.user_id, u.job_title, u.role_name, m.role_name AS manager_role,
    CASE WHEN path IS NULL THEN 'role_not_in_graph' WHEN list_contains(path, m.role_name) THEN 'ok'
        ELSE 'not_in_manager_tree' END AS outcome,
    (len(path) - list_position(path, m.role_name))::INT AS levels
FROM crm_users u LEFT JOIN crm_users m ON m.user_id = u.manager_id
LEFT JOIN ({_SHORTEST_PATHS}) p ON p.role_name = u.role_name AND p.path_no = 1
WHERE regexp_matches(lower(u.company), 'guard|crm')
"""

MANAGER_DISTANCE_COUNTS = f"""
SELECT outcome, levels, count(*) AS user_count, count(*) FILTER (is_active) AS active_count
FROM ({MANAGER_DISTANCE}) JOIN crm_users USING (user_id) GROUP BY outcome, levels
"""

ROLE_ISLANDS = f"""
WITH RECURSIVE adjacent AS ({ROLE_NEIGHBOURS}), connected AS (
    SELECT role_name, role_name AS other FROM adjacent
    ANTI JOIN ({_SHORTEST_PATHS}) USING (role_name)
    UNION SELECT c.role_name, a.neighbour FROM connected c JOIN adjacent a ON a.role_name = c.other)
SELECT role_name, min(other) AS island_name, count(*) AS island_size,
    (SELECT count(*) FROM crm_users u WHERE u.role_name = connected.role_name) AS user_count
FROM connected GROUP BY role_name
"""

ROLE_HEADCOUNT_ROLLUP = f"""
WITH roles AS (
    SELECT *, (SELECT count(*) FROM crm_users u WHERE u.role_name = p.role_name) AS own_users
    FROM ({_SHORTEST_PATHS}) p WHERE path_no = 1
), totals AS (
    SELECT role_name, count(*) - 1 AS roles_below, sum(own_users)::BIGINT AS total_users
    FROM (SELECT unnest(path) AS role_name, own_users FROM roles) GROUP BY role_name)
SELECT role_name, hops, roles_below, own_users, total_users FROM roles JOIN totals USING (role_name)
"""
