"""DuckDB reference queries that the tests use to verify the traffic reports."""

from footfall.functions.lines_sql import explode_windows, requests

_REQUESTS = requests("access_log")

TOP_PAGES_PER_FOLDER = f"""
WITH counts AS (
    SELECT regexp_extract(path, '(?s)^.*/') AS folder, regexp_extract(path, '[^/]*$') AS page_name,
           count(*) AS hits
    FROM {_REQUESTS} GROUP BY ALL)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY hits DESC, page_name) AS rank,
       page_name, hits, (sum(hits) OVER (PARTITION BY folder))::BIGINT AS folder_hits
FROM counts
QUALIFY rank <= 2
"""

DAILY_TRENDING_PATHS = f"""
WITH counts AS (SELECT request_day, path, count(*) AS hits FROM {_REQUESTS} GROUP BY ALL),
gains AS (
    SELECT a.*, coalesce(b.hits, 0) AS previous_hits, a.hits - previous_hits AS gain
    FROM counts a LEFT JOIN counts b ON a.path = b.path AND a.request_day = b.request_day + 1)
SELECT request_day, row_number() OVER (PARTITION BY request_day ORDER BY gain DESC, path) AS rank,
       path, hits, previous_hits, gain
FROM gains WHERE gain > 0
QUALIFY rank <= 10
"""

TRAFFIC_ROLLUP = f"""
SELECT (3 - grouping(request_day) - grouping(server_name) - grouping(status))::INT AS depth,
       request_day, server_name, status, count(*) AS requests, count(DISTINCT host) AS hosts,
       sum(coalesce(response_bytes, 0))::BIGINT AS response_bytes
FROM {_REQUESTS}
GROUP BY ROLLUP (request_day, server_name, status)
HAVING count(*) > 0
"""

TOP_FAILING_PATHS = f"""
WITH r AS {_REQUESTS},
failed AS (
    SELECT status, path, count(*) AS failures, max(request_time) AS last_failure
    FROM r WHERE status BETWEEN 400 AND 599 GROUP BY ALL)
SELECT status, row_number() OVER (PARTITION BY status ORDER BY failures DESC, path) AS rank,
       path, failures, requests, failures / requests AS failure_share, last_failure
FROM failed JOIN (SELECT path, count(*) AS requests FROM r GROUP BY path) USING (path)
QUALIFY rank <= 10
"""

HEAVY_HOSTS = f"""
WITH r AS {_REQUESTS},
heavy AS (
    SELECT host, window_start, count(*) AS n
    FROM {explode_windows("r", "request_time")} GROUP BY ALL HAVING n >= 10)
SELECT host, max(n) AS peak_requests,
       first(window_start ORDER BY n DESC, window_start) AS peak_start,
       count(*) AS heavy_windows, any_value(requests) AS requests
FROM heavy JOIN (SELECT host, count(*) AS requests FROM r GROUP BY host) USING (host)
GROUP BY host
"""

EXACT_PATH_VISITORS = f"""
SELECT path, count(*) AS hits, count(DISTINCT host) AS hosts FROM {_REQUESTS} GROUP BY path
"""
