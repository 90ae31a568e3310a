"""DuckDB reference queries that the tests use to verify the navigation reports."""

from footfall.functions.lines_sql import requests, utc_day

# Every request with its per-host sequence number, visit number and previous path.
CLICKS = f"""(
    SELECT *, count_if(from_path IS NULL) OVER (PARTITION BY host ORDER BY place) AS visit
    FROM (
        SELECT host, request_time, path, row_number() OVER w AS place,
               CASE WHEN request_time - lag(request_time) OVER w <= 1800
                    THEN lag(path) OVER w END AS from_path
        FROM {requests("access_log")}
        WINDOW w AS (PARTITION BY host ORDER BY request_time, line_id)))"""

VISIT_SESSIONS = f"""
SELECT host, min(request_time) AS start_time, max(request_time) AS end_time, count(*) AS requests,
       count(DISTINCT path) AS paths, arg_min(path, place) AS entry_path,
       arg_max(path, place) AS exit_path
FROM {CLICKS}
GROUP BY host, visit
"""

PATH_TRANSITIONS = f"""
SELECT from_path, path AS to_path, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM {CLICKS}
WHERE from_path IS NOT NULL
GROUP BY from_path, path
"""

SIGNUP_FUNNEL = f"""
WITH home AS (
    SELECT *, min(place) FILTER (path = '/portal/index.jsp') OVER (PARTITION BY host, visit) AS home
    FROM {CLICKS}),
steps AS (
    SELECT {utc_day("min(request_time)")} AS visit_day, min(home) AS home_at,
           min(place) FILTER (path = '/account/signup.jsp' AND place > home) AS form_at,
           max(place) FILTER (path = '/account/welcome.jsp') AS welcome_at
    FROM home GROUP BY host, visit)
SELECT visit_day, count(*) AS visits, count(home_at) AS reached_home,
       count(form_at) AS reached_form, count(*) FILTER (welcome_at > form_at) AS reached_welcome
FROM steps
GROUP BY visit_day
"""

PATH_IMPORTANCE = f"""
WITH RECURSIVE clicks AS MATERIALIZED {CLICKS},
nodes AS MATERIALIZED (SELECT path, count(*) OVER () AS n FROM clicks GROUP BY path),
links AS MATERIALIZED (
    SELECT from_path, path AS to_path,
           count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
    FROM clicks WHERE from_path <> path GROUP BY from_path, path),
scores AS (
    SELECT 0 AS iteration, path, 1 / n AS score FROM nodes
    UNION ALL
    SELECT idle.iteration + 1, path, 0.15 / n + 0.85 * (coalesce(received, 0) + unsent / n)
    FROM nodes
    JOIN (SELECT iteration, sum(if(path IN (SELECT from_path FROM links), 0, score)) AS unsent
          FROM scores GROUP BY iteration) idle ON idle.iteration < 20
    LEFT JOIN (SELECT to_path, sum(score * share) AS received
               FROM scores JOIN links ON path = from_path GROUP BY to_path) ON path = to_path)
SELECT path, score AS importance FROM scores WHERE iteration = 20
"""

PATH_CLICK_DEPTH = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_path, path AS to_path FROM {CLICKS}),
reached (path, depth) USING KEY (path) AS (
    SELECT DISTINCT to_path, 0 FROM links WHERE to_path = '/portal/index.jsp'
    UNION ALL
    SELECT DISTINCT to_path, depth + 1
    FROM reached JOIN links ON path = from_path
    WHERE to_path NOT IN (SELECT path FROM recurring.reached))
SELECT path, depth FROM (SELECT DISTINCT to_path AS path FROM links) LEFT JOIN reached USING (path)
"""
