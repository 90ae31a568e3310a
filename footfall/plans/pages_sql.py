"""DuckDB reference queries that the tests use to verify the page reports."""

from footfall.functions.lines_sql import interval_start, pages

PAGE_RANKING = f"""
SELECT page, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, page) AS rank
FROM {pages("access_log")}
GROUP BY page
"""

FILE_TOP_PAGES = f"SELECT rank, page, hits FROM ({PAGE_RANKING}) WHERE rank <= 2"

DAILY_TOP_PAGES = f"""
SELECT file_day, row_number() OVER (PARTITION BY file_day ORDER BY hits DESC, page) AS rank,
       page, hits, hits / sum(hits) OVER (PARTITION BY file_day) AS hit_share
FROM (SELECT file_day, page, count(*) AS hits FROM {pages("access_log")} GROUP BY ALL)
QUALIFY rank <= 10
"""

_BATCH_COUNTS = f"""(
    SELECT page, {interval_start(2)} AS batch_start, count(*) AS batch_hits
    FROM {pages("access_topic")} GROUP BY ALL)"""

ARCHIVED_BATCH_TOP_PAGES = f"""
SELECT batch_start,
       row_number() OVER (PARTITION BY batch_start ORDER BY batch_hits DESC, page) AS rank,
       page, batch_hits AS hits
FROM {_BATCH_COUNTS}
QUALIFY rank <= 2
"""

PAGE_TOTAL_HISTORY = f"""
SELECT page, batch_start, batch_hits, (sum(batch_hits) OVER w)::BIGINT AS total_hits,
       lead(batch_start) OVER w AS next_batch_start
FROM {_BATCH_COUNTS}
WINDOW w AS (PARTITION BY page ORDER BY batch_start)
"""

RUNNING_TOP_PAGES_BY_BATCH = f"""
WITH batches AS (SELECT DISTINCT {interval_start(2)} AS batch_start FROM access_topic),
boards AS (
    SELECT b.batch_start, min({{'deficit': -total_hits, 'page': page}}, 2) AS leaders
    FROM batches b JOIN ({PAGE_TOTAL_HISTORY}) h
      ON b.batch_start >= h.batch_start
     AND b.batch_start < coalesce(next_batch_start, 1::BIGINT << 62)
    GROUP BY ALL)
SELECT batch_start, rank, leaders[rank].page AS page, -leaders[rank].deficit AS hits
FROM (SELECT *, generate_subscripts(leaders, 1) AS rank FROM boards)
"""
