"""DuckDB reference query that the tests use to verify the rolled-up page counts."""

from footfall.functions.lines_sql import interval_start, pages

FOLDED_PAGE_COUNTS = f"""
WITH aged AS (
    SELECT page, arrived_at,
           CASE WHEN {interval_start(3600)} + 3600 <= old THEN 3600
                WHEN {interval_start(60)} + 60 <= old THEN 60 ELSE 2 END AS period_seconds
    FROM {pages("access_topic")}, (SELECT epoch(max(arrived_at)) - 600 AS old FROM access_topic))
SELECT floor(epoch(arrived_at) / period_seconds)::BIGINT * period_seconds AS period_start,
       period_seconds, page, count(*) AS hits
FROM aged
GROUP BY ALL
"""
