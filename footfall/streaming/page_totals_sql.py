"""DuckDB reference queries used by the tests to verify the page total jobs' final results."""

from footfall.functions.lines_sql import pages

PAGE_TOTALS = (
    f"SELECT page, count(*) AS hits FROM {pages('access_topic')} GROUP BY page"
)

RUNNING_TOP_PAGES = f"""
SELECT row_number() OVER (ORDER BY hits DESC, page) AS rank, page, hits
FROM ({PAGE_TOTALS})
QUALIFY rank <= 2
"""

BACKFILLED_TOP_PAGES = f"""
WITH totals AS (
    SELECT page, coalesce(f.n, 0) AS file_hits, coalesce(t.hits, 0) AS live_hits
    FROM (SELECT page, count(*) AS n FROM {pages("access_log")} GROUP BY page) f
    FULL JOIN ({PAGE_TOTALS}) t USING (page))
SELECT row_number() OVER (ORDER BY file_hits + live_hits DESC, page) AS rank, *,
       file_hits + live_hits AS hits
FROM totals
QUALIFY rank <= 10
"""

EXPIRING_PAGE_TOTALS = f"""
WITH hits AS (
    SELECT page, epoch_us(arrived_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY page ORDER BY micros) AS pause
    FROM {pages("access_topic")}),
last_runs AS (
    SELECT * FROM hits
    QUALIFY micros >= max(micros) FILTER (pause IS NULL OR pause > 600000000)
                      OVER (PARTITION BY page))
SELECT page, count(*) AS hits, floor(min(micros) / 1000)::BIGINT AS first_ms,
       floor(max(micros) / 1000)::BIGINT AS last_ms
FROM last_runs
GROUP BY page
HAVING max(micros) >= (SELECT epoch_us(max(arrived_at)) FROM access_topic) - 600000000
"""
