"""DuckDB reference SQL for sign-up outcomes, used to verify the results in tests."""

from footfall.functions.lines_sql import requests

SIGNUP_OUTCOMES = f"""
WITH timed AS (SELECT *, epoch_us(arrived_at) // 1000 AS millis FROM access_topic),
steps AS (SELECT * FROM {requests("timed")})
SELECT f.topic, f.partition_id, f.record_offset, f.host, f.millis AS opened_ms,
       min(w.millis) AS finished_ms,
       CASE WHEN min(w.millis) IS NOT NULL THEN 'finished'
            WHEN (SELECT max(millis) FROM timed) > f.millis + 1800000 THEN 'abandoned'
            ELSE 'pending' END AS outcome
FROM steps f
LEFT JOIN steps w ON w.host = f.host AND w.path = '/account/welcome.jsp'
    AND w.millis BETWEEN f.millis AND f.millis + 1800000
WHERE f.path = '/account/signup.jsp'
GROUP BY f.topic, f.partition_id, f.record_offset, f.host, f.millis
"""
