"""DuckDB SQL reference implementation of frequent path sets, used to check results in tests."""

from footfall.plans.navigation_sql import CLICKS

FREQUENT_PATH_SETS = f"""
WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY host, visit) AS visit, path FROM {CLICKS}),
singles AS MATERIALIZED (
    SELECT path, list(visit) AS holders, total
    FROM held, (SELECT max(visit) AS total FROM held)
    GROUP BY path, total
    HAVING count(*) >= 10 AND 1000 * count(*) >= total),
sets(members, holders, chance, total) AS (
    SELECT [path], holders, len(holders) / total, total FROM singles
    UNION ALL
    SELECT * FROM (
        SELECT members || [path], list_intersect(sets.holders, singles.holders) AS common,
               chance * len(singles.holders) / sets.total, sets.total
        FROM sets JOIN singles ON path > members[-1])
    WHERE len(common) >= 10 AND 1000 * len(common) >= total)
SELECT array_to_string(members, ' ') AS paths, len(members)::INT AS path_count,
       len(holders) AS visits, visits / total AS support, support / chance AS lift
FROM sets
WHERE len(members) > 1
"""
