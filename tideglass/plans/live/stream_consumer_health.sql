WITH watched AS (
    SELECT group_id, topic FROM offset_commits
    UNION
    VALUES ('vessel-consumer-group', 'ais.vessels'), ('aircraft-consumer-group', 'adsb.aircraft')
), ends AS (
    SELECT topic, partition_no, max(record_offset) + 1 AS end_offset, max(received_at) AS newest
    FROM topic_records
    GROUP BY ALL
), positions AS (
    SELECT
        group_id, topic, partition_no, max(committed_at) AS committed_at,
        last(committed_offset ORDER BY committed_at, committed_offset) AS reached,
        max(committed_offset) AS highest
    FROM offset_commits
    WHERE committed_offset IS NOT NULL
    GROUP BY ALL
)
SELECT
    group_id, topic, partition_no, committed_at, end_offset - coalesce(reached, 0) AS lag_records,
    coalesce(highest - reached, 0) AS rewound_by,
    CASE
        WHEN committed_at IS NULL THEN 'never_committed'
        WHEN lag_records <= 0 THEN 'caught_up'
        WHEN rewound_by > 0 THEN 'rewound'
        WHEN newest > committed_at + INTERVAL 1 HOUR THEN 'stalled'
        ELSE 'behind'
    END AS health
FROM watched JOIN ends USING (topic) LEFT JOIN positions USING (group_id, topic, partition_no)
