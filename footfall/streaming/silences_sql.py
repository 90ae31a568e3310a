"""DuckDB reference SQL for partition gaps, used to verify the final result in tests."""

PARTITION_SILENCES = """
WITH gaps AS (
    SELECT *, lead(heard) OVER (PARTITION BY topic, partition_id ORDER BY heard) AS heard_next,
           coalesce(heard_next, max(heard) OVER ()) AS quiet_until
    FROM (SELECT DISTINCT topic, partition_id, epoch_us(arrived_at) AS heard FROM action_topic))
SELECT topic, partition_id, floor(heard / 1000)::BIGINT AS from_ms,
       floor(quiet_until / 1000)::BIGINT AS until_ms, heard_next IS NULL AS ongoing
FROM gaps
WHERE quiet_until - heard > 30000000
"""
