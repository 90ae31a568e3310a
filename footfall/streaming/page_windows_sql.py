"""DuckDB reference queries used by the tests to verify the windowed page jobs' final results."""

from footfall.functions.lines_sql import explode_windows, interval_start, pages

_HITS = pages("access_topic")

BATCH_PAGE_COUNTS = f"""
SELECT {interval_start(2)} AS batch_start, page, count(*) AS hits FROM {_HITS} GROUP BY ALL
"""

_BATCH_TOP_PAGES = """
SELECT batch_start, row_number() OVER (PARTITION BY batch_start ORDER BY hits DESC, page) AS rank,
       page, hits
FROM (SELECT {batch_start} AS batch_start, page, count(*) AS hits FROM {hits} GROUP BY ALL)
QUALIFY rank <= {k}
"""

BATCH_TOP_TWO = _BATCH_TOP_PAGES.format(batch_start=interval_start(2), hits=_HITS, k=2)

BATCH_TOP_TEN = _BATCH_TOP_PAGES.format(batch_start=interval_start(3), hits=_HITS, k=10)

SLIDING_TOP_PAGES = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, page) AS rank,
       page, count(*) AS hits
FROM {explode_windows(_HITS)}
GROUP BY window_start, window_end, page
QUALIFY rank <= 2
"""
