"""DuckDB reference queries that the tests use to verify the ingest jobs' final results."""

from footfall.functions.lines_sql import interval_start, tokens

_BOTH_TOPICS = "(SELECT * FROM access_topic UNION ALL SELECT * FROM action_topic)"

TOPIC_ARCHIVE = f"""
SELECT topic, partition_id, {interval_start(3600)} AS hour_start, count(*) AS records,
       count(*) - count(line) AS null_lines, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, sum(coalesce(strlen(line), 0))::BIGINT AS line_bytes
FROM {_BOTH_TOPICS}
GROUP BY ALL
"""

ACTION_QUARANTINE = f"""
SELECT topic, partition_id, record_offset,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(tokens) < 6 THEN 'too_few_tokens'
            WHEN millis IS NULL THEN 'bad_timestamp' END AS reason,
       line
FROM {tokens("action_topic")}
WHERE reason IS NOT NULL
"""

SHARED_TOPIC_SPLIT = f"""
SELECT topic, partition_id,
       CASE WHEN len(tokens) >= 6 AND millis IS NOT NULL THEN 'action'
            WHEN line LIKE '%"% % %"%' THEN 'access'
            ELSE 'rejected' END AS route,
       count(*) AS records
FROM {tokens(_BOTH_TOPICS)}
GROUP BY ALL
"""

WITHOUT_RESENDS = """
SELECT topic, partition_id, record_offset, line
FROM action_topic
WHERE line IS NOT NULL
QUALIFY coalesce(
    epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
        PARTITION BY line ORDER BY arrived_at, topic, partition_id, record_offset) > 60000000,
    true)
"""
