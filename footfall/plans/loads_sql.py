"""DuckDB reference queries that the tests use to verify the loaded tables."""

from footfall.functions.lines_sql import actions, pages, requests, timed_actions

PAGE_HITS = f"SELECT line_id, request, target, page FROM {pages('access_log')}"

USER_ACTIONS = f"""
SELECT line_id, tokens[1] AS date, millis AS timestamp, userid, pageid, plate, behavior
FROM {actions("action_log")}
"""

ACCESS_LINE_QUARANTINE = f"""
SELECT line_id,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN line NOT LIKE '%"%"%' THEN 'too_few_quotes'
            ELSE 'short_request' END AS reason,
       line
FROM {pages("access_log", keep_malformed=True)}
WHERE page IS NULL
"""

ACCESS_REQUESTS = f"""
SELECT line_id, host, remote_user, request_time, request_day, method, target, path, protocol,
       status, response_bytes
FROM {requests("access_log")}
"""

DAILY_PATH_HITS = f"""
SELECT request_day, path, count(*) AS hits, count(*) FILTER (file_day > request_day) AS late_hits,
       max(file_day) AS last_file_day
FROM {requests("access_log")}
GROUP BY request_day, path
"""

EXACT_ROLLING_ACTIVE_USERS = f"""
WITH activity AS (
    SELECT action_day, userid FROM {timed_actions("action_log")} WHERE known_user IS NOT NULL)
SELECT action_day, count(*) AS actions, count(DISTINCT userid) AS daily_users,
       (SELECT count(DISTINCT userid) FROM activity week
        WHERE week.action_day BETWEEN today.action_day - 6 AND today.action_day) AS weekly_users
FROM activity today
GROUP BY action_day
"""
