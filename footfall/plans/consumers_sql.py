"""DuckDB reference queries that the tests use to validate the consumer reports."""

from footfall.functions.lines_sql import interval_start, pages

_POSITIONS = """(
    SELECT consumer_group, topic, partition_id, max(until_offset) AS committed_offset
    FROM offset_commits GROUP BY ALL)"""

_RECORDS = """(
    SELECT *, NOT EXISTS (
        SELECT 1 FROM offset_commits c
        WHERE consumer_group = 'page_totals' AND c.topic = r.topic
          AND c.partition_id = r.partition_id AND until_offset > record_offset) AS is_unread
    FROM access_topic r)"""

OFFSET_RANGES = f"""
SELECT {interval_start(2)} AS batch_start, topic, partition_id, min(record_offset) AS from_offset,
       max(record_offset) + 1 AS until_offset, count(*) AS records
FROM access_topic
GROUP BY ALL
"""

UNREAD_RECORDS = (
    f"SELECT topic, partition_id, record_offset, line FROM {_RECORDS} WHERE is_unread"
)

COMMIT_OFFSETS = f"""
WITH run AS (
    SELECT 'page_totals' AS consumer_group, topic, partition_id,
           max(record_offset) + 1 AS reached, count(*) AS n
    FROM {_RECORDS} WHERE is_unread GROUP BY ALL)
SELECT consumer_group, topic, partition_id, committed_offset AS old_offset,
       coalesce(reached, committed_offset) AS new_offset, coalesce(n, 0) AS records_read
FROM {_POSITIONS} FULL JOIN run USING (consumer_group, topic, partition_id)
"""

RESUME_PAGE_TOTALS = f"""
SELECT page, count(*) FILTER (NOT is_unread) AS hits_before,
       count(*) FILTER (is_unread) AS hits_added, count(*) AS hits
FROM {pages(_RECORDS)}
GROUP BY page
"""

REPLAY_COMMITTED_BATCHES = f"""
WITH members AS (
    SELECT DISTINCT batch_id, topic, partition_id, record_offset, page
    FROM {pages("access_topic")} JOIN offset_commits USING (topic, partition_id)
    WHERE consumer_group = 'page_totals'
      AND from_offset <= record_offset AND record_offset < until_offset)
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, page) AS rank,
       page, count(*) AS hits
FROM members
GROUP BY batch_id, page
QUALIFY rank <= 2
"""

CONSUMER_LAG = f"""
WITH offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM access_topic)
SELECT consumer_group, topic, partition_id, committed_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (committed_offset IS NULL OR record_offset >= committed_offset) AS unread,
       CASE WHEN committed_offset IS NULL THEN 'uncommitted'
            WHEN committed_offset < min(record_offset) THEN 'expired'
            WHEN committed_offset > end_offset THEN 'ahead'
            WHEN committed_offset = end_offset THEN 'caught_up'
            ELSE 'behind' END AS state
FROM offered LEFT JOIN {_POSITIONS} USING (consumer_group, topic, partition_id)
GROUP BY consumer_group, topic, partition_id, committed_offset
"""

OFFSET_LEDGER_AUDIT = """
WITH ranges AS (
    SELECT DISTINCT {'consumer_group': consumer_group, 'topic': topic,
                     'partition_id': partition_id} AS reader, batch_id, from_offset, until_offset
    FROM offset_commits WHERE from_offset < until_offset),
pieces AS (
    SELECT reader, low, lead(low) OVER (PARTITION BY reader ORDER BY low) AS high
    FROM (SELECT DISTINCT reader, unnest([from_offset, until_offset]) AS low FROM ranges)
    QUALIFY high IS NOT NULL),
faults AS (
    SELECT p.reader, low, high, if(count(batch_id) = 0, 'gap', 'overlap') AS kind
    FROM pieces p LEFT JOIN ranges r
      ON p.reader = r.reader AND from_offset <= low AND low < until_offset
    GROUP BY p.reader, low, high HAVING count(batch_id) <> 1),
runs AS (
    SELECT *, high - sum(high::HUGEINT - low) OVER (PARTITION BY reader, kind ORDER BY low) AS run
    FROM faults)
SELECT reader.consumer_group, reader.topic, reader.partition_id,
       min(low) AS from_offset, max(high) AS until_offset, kind
FROM runs
GROUP BY reader, kind, run
"""
