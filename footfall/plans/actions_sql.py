"""DuckDB reference queries that the tests use to validate the action reports."""

from footfall.functions.lines_sql import actions, explode_windows, timed_actions, tokens

ACTION_TOKENS = (
    f"SELECT line_id, tokens, len(tokens) AS token_count FROM {tokens('action_log')}"
)

REGISTRATION_LINES = f"""
SELECT line_id, line, millis IS NOT NULL AS typed
FROM {tokens("action_log")}
WHERE tokens[6] = 'register'
"""

REGISTRATION_WINDOWS_EVENT_TIME = f"""
SELECT window_start, window_end, count(*) AS registrations
FROM {explode_windows(timed_actions("action_log"), "millis // 1000")}
WHERE behavior = 'register'
GROUP BY ALL
"""

ARCHIVED_REGISTRATION_WINDOWS = f"""
WITH w AS {explode_windows(tokens("action_topic"))},
series AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), 5)) AS window_start FROM w)
SELECT window_start, window_start + 10 AS window_end,
       count(millis) FILTER (tokens[6] = 'register') AS registrations
FROM series LEFT JOIN w USING (window_start)
GROUP BY window_start
"""

DAILY_REGISTRATION_SUMMARY = f"""
SELECT *, registrations / nullif(views, 0) AS registrations_per_view,
       (sum(registrations) OVER (ORDER BY action_day))::BIGINT AS registrations_to_date
FROM (
    SELECT action_day, count(*) FILTER (behavior = 'view') AS views,
           count(*) FILTER (behavior = 'register') AS registrations,
           count(DISTINCT known_user) AS active_users
    FROM {timed_actions("action_log")} GROUP BY action_day)
"""

SECTION_TOP_PAGES = f"""
SELECT plate, row_number() OVER (PARTITION BY plate ORDER BY count(*) DESC, pageid) AS rank,
       pageid, count(*) AS views, count(DISTINCT known_user) AS viewers
FROM {actions("action_log")}
WHERE behavior = 'view'
GROUP BY plate, pageid
QUALIFY rank <= 10
"""

USER_RETENTION = f"""
WITH activity AS (SELECT * FROM {timed_actions("action_log")} WHERE known_user IS NOT NULL),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_users
    FROM (SELECT userid, min(action_day) AS cohort_day FROM activity GROUP BY userid))
SELECT cohort_day, (action_day - cohort_day)::INT AS days_later,
       count(DISTINCT userid) AS active_users, cohort_users,
       count(DISTINCT userid) / cohort_users AS retained
FROM activity JOIN members USING (userid)
GROUP BY cohort_day, days_later, cohort_users
"""

SOCKET_TOPIC_RECONCILIATION = r"""
WITH t AS (SELECT regexp_replace(line, '[\r\n]+$', '') AS line, count(*) AS n
           FROM action_topic WHERE line IS NOT NULL GROUP BY 1),
s AS (SELECT regexp_replace(line, '[\r\n]+$', '') AS line, count(*) AS n
      FROM action_socket WHERE line IS NOT NULL GROUP BY 1)
SELECT line, coalesce(t.n, 0) AS topic_copies, coalesce(s.n, 0) AS socket_copies
FROM t FULL JOIN s USING (line)
WHERE t.n IS DISTINCT FROM s.n
"""

REGISTRATION_CLOCK_COMPARISON = f"""
WITH r AS (SELECT * FROM {timed_actions("action_topic")} WHERE behavior = 'register'),
a AS (SELECT window_start, count(*) AS n FROM {explode_windows("r")} GROUP BY ALL),
e AS (SELECT window_start, count(*) AS n FROM {explode_windows("r", "millis // 1000")} GROUP BY ALL)
SELECT window_start, window_start + 10 AS window_end, coalesce(a.n, 0) AS by_arrival,
       coalesce(e.n, 0) AS by_event, by_arrival - by_event AS difference
FROM a FULL JOIN e USING (window_start)
"""

SORTED_ARRIVAL_DELAYS = f"""
SELECT topic, partition_id, list_sort(list(floor(epoch_us(arrived_at) / 1000)::BIGINT - millis))
FROM {timed_actions("action_topic")}
GROUP BY ALL
"""
