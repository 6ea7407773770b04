WITH records AS {{monitored_records}}, checks AS (
    SELECT topic, to_timestamp(30 * unnest(generate_series(
        (epoch_us(min(received_at)) + 29999999) // 30000000, epoch_us(max(received_at)) // 30000000
    ))) AS checked_at
    FROM records
    GROUP BY topic
), ends AS (
    SELECT DISTINCT group_id, topic, partition_no, received_at AS checked_at,
        max(record_offset) OVER (
            PARTITION BY topic, partition_no ORDER BY received_at
        ) + 1 AS end_offset
    FROM records
), positions AS (
    SELECT
        group_id, topic, partition_no, committed_at AS checked_at, max(committed_offset) AS reached
    FROM offset_commits
    WHERE committed_offset IS NOT NULL
    GROUP BY ALL
)
SELECT
    group_id, topic, checked_at, count(*) AS partition_count,
    sum(end_offset - coalesce(reached, 0))::BIGINT AS total_lag,
    max(end_offset - coalesce(reached, 0)) AS max_lag
FROM (SELECT DISTINCT group_id, topic, partition_no FROM records)
JOIN checks USING (topic)
ASOF JOIN ends USING (group_id, topic, partition_no, checked_at)
ASOF LEFT JOIN positions USING (group_id, topic, partition_no, checked_at)
GROUP BY ALL
