"""DuckDB reference queries that the tests use to verify the audience jobs' final results."""

from footfall.functions.lines_sql import actions, explode_windows, timed_actions

SECTION_WINDOWS = f"""
SELECT window_start, window_end, plate, count(*) AS views, count(DISTINCT known_user) AS viewers,
       count(*) - count(known_user) AS anonymous_views
FROM {explode_windows(actions("action_topic"))}
WHERE behavior = 'view'
GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH paused AS (
    SELECT userid, millis, plate,
           millis - lag(millis) OVER (PARTITION BY userid ORDER BY millis) AS pause
    FROM {timed_actions("action_topic")} WHERE known_user IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY millis) AS number
    FROM paused)
SELECT userid, min(millis) AS start_ms, max(millis) AS end_ms, count(*) AS actions,
       count(DISTINCT plate) AS sections
FROM numbered
GROUP BY userid, number
"""
