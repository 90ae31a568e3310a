"""DuckDB reference SQL for the ledger after a takeover, used to verify the results in tests."""

from footfall.functions.lines_sql import interval_start

CONSUMER_TAKEOVER = f"""
WITH committed AS (
    SELECT topic, partition_id, max(until_offset) AS start
    FROM offset_commits WHERE consumer_group = 'page_totals' GROUP BY ALL),
starts AS (
    SELECT topic, partition_id, coalesce(min(start), min(record_offset)) AS start
    FROM access_topic FULL JOIN committed USING (topic, partition_id) GROUP BY ALL),
batches AS (
    SELECT s.topic, s.partition_id, start, {interval_start(2)} AS batch_start,
           count(record_offset) AS records, max(record_offset) + 1 AS next_offset
    FROM starts s LEFT JOIN access_topic r
        ON r.topic = s.topic AND r.partition_id = s.partition_id AND record_offset >= start
    GROUP BY ALL),
ends AS (
    SELECT *, coalesce(max(next_offset)
        OVER (PARTITION BY topic, partition_id ORDER BY batch_start), start) AS until_offset
    FROM batches)
SELECT topic, partition_id, batch_start,
       lag(until_offset, 1, start)
           OVER (PARTITION BY topic, partition_id ORDER BY batch_start) AS from_offset,
       until_offset, records
FROM ends
"""
