"""DuckDB reference queries used by the tests to verify the registration jobs' final results."""

from footfall.functions.lines_sql import explode_windows, pages, timed_actions, tokens

_BY_TOKEN = "tokens[6] = 'register'"
_TYPED = f"{_BY_TOKEN} AND millis IS NOT NULL"


def _filled_windows_sql(
    table: str, is_registration: str, opens_series: str = "true"
) -> str:
    return f"""
    WITH counts AS (
        SELECT window_start, count(*) FILTER ({is_registration}) AS n
        FROM {explode_windows(tokens(table))} GROUP BY window_start),
    series AS (
        SELECT unnest(generate_series(min(window_start) FILTER ({opens_series}),
                                      max(window_start), 5)) AS window_start
        FROM counts)
    SELECT window_start, window_start + 10 AS window_end, coalesce(n, 0) AS registrations
    FROM series LEFT JOIN counts USING (window_start)
    """


SOCKET_WINDOWS = _filled_windows_sql("action_socket", _TYPED)
SOCKET_WINDOWS_BY_TOKEN = _filled_windows_sql("action_socket", _BY_TOKEN)
TOPIC_WINDOWS = _filled_windows_sql("action_topic", _TYPED)
TOPIC_WINDOWS_BY_TOKEN = _filled_windows_sql("action_topic", _BY_TOKEN)
TOPIC_WINDOWS_FROM_FIRST = _filled_windows_sql(
    "action_topic", _BY_TOKEN, opens_series="n > 0"
)

REGISTRATION_SPIKES = f"""
WITH r AS (SELECT arrived_at FROM {tokens("action_topic")} WHERE {_BY_TOKEN}),
counts AS (
    SELECT window_start, window_end, count(*) AS registrations FROM {explode_windows("r")} GROUP BY ALL),
compared AS (
    SELECT *, (SELECT count(*) FROM r WHERE epoch(arrived_at) >= window_start - 300
                                        AND epoch(arrived_at) < window_start) AS baseline
    FROM counts)
SELECT * FROM compared
WHERE registrations >= 3 AND 10 * registrations > baseline
  AND window_start - 300 >= (SELECT epoch(min(arrived_at)) FROM action_topic)
"""

REGISTRATIONS_WITH_LATE_ROWS = f"""
SELECT window_start, window_end,
       count(*) FILTER (epoch_us(arrived_at) <= (millis + 35000) * 1000) AS registrations,
       count(*) - registrations AS late_registrations
FROM {explode_windows(timed_actions("action_topic"), "millis // 1000")}
WHERE behavior = 'register'
GROUP BY window_start, window_end
"""

HITS_AND_REGISTRATIONS = f"""
WITH h AS (
    SELECT window_start, count(*) AS n, count(*) FILTER (page = 'signup.jsp') AS form
    FROM {explode_windows(pages("access_topic"))} GROUP BY window_start),
r AS (
    SELECT window_start, count(*) AS n
    FROM {explode_windows(tokens("action_topic"))} WHERE {_BY_TOKEN} GROUP BY window_start)
SELECT window_start, window_start + 10 AS window_end, coalesce(h.n, 0) AS hits,
       coalesce(form, 0) AS form_hits, coalesce(r.n, 0) AS registrations,
       registrations / h.n AS registrations_per_hit
FROM h FULL JOIN r USING (window_start)
"""
