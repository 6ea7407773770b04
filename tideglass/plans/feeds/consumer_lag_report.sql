WITH ends AS (
    SELECT group_id, topic, partition_no, max(record_offset) + 1 AS end_offset
    FROM {{monitored_records}}
    GROUP BY ALL
), positions AS (
    SELECT
        group_id, topic, partition_no,
        last(committed_offset ORDER BY committed_at, committed_offset) AS reached
    FROM offset_commits
    WHERE committed_offset IS NOT NULL
    GROUP BY ALL
)
SELECT
    group_id, topic, partition_no, coalesce(reached, 0) AS committed_offset, end_offset,
    end_offset - committed_offset AS lag_records,
    (sum(lag_records) OVER pair)::BIGINT AS group_lag,
    max(lag_records) OVER pair AS group_max_lag
FROM ends LEFT JOIN positions USING (group_id, topic, partition_no)
WINDOW pair AS (PARTITION BY group_id, topic)
