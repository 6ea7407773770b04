WITH commits AS (
    FROM offset_commits WHERE committed_offset IS NOT NULL
), clocks AS (
    SELECT
        topic, partition_no, max(moment) AS checked_at,
        date_trunc('minute', max(moment)) - INTERVAL 59 MINUTES AS since
    FROM (
        SELECT topic, partition_no, received_at AS moment FROM topic_records
        UNION ALL
        SELECT topic, partition_no, committed_at FROM commits
    )
    GROUP BY topic, partition_no
), logs AS (
    SELECT
        topic, partition_no, checked_at, since, min(record_offset) AS first_offset,
        max(record_offset) + 1 AS end_offset,
        coalesce(max(record_offset) FILTER (received_at < since) + 1, first_offset) AS earlier_end
    FROM topic_records JOIN clocks USING (topic, partition_no)
    GROUP BY topic, partition_no, checked_at, since
), watched AS (
    SELECT topic, partition_no, group_id, committed_at, committed_offset FROM commits
    UNION ALL
    SELECT topic, partition_no, group_id, NULL, NULL
    FROM logs JOIN (
        VALUES
            ('vessel-consumer-group', 'ais.vessels'), ('aircraft-consumer-group', 'adsb.aircraft')
    ) AS monitored(group_id, topic) USING (topic)
), positions AS (
    SELECT
        topic, partition_no, group_id, checked_at, end_offset, end_offset - earlier_end AS produced,
        coalesce(last(committed_offset ORDER BY committed_at NULLS FIRST, committed_offset), 0)
            AS reached,
        last(committed_offset ORDER BY committed_at, committed_offset) FILTER (committed_at < since)
            AS reached_earlier,
        first_offset
    FROM watched JOIN logs USING (topic, partition_no)
    GROUP BY topic, partition_no, group_id, checked_at, end_offset, earlier_end, first_offset
), waiting AS (
    SELECT
        *, end_offset - reached AS lag_records,
        reached - coalesce(reached_earlier, least(first_offset, reached)) AS consumed,
        (
            SELECT min(received_at) FROM topic_records AS own
            WHERE own.topic = positions.topic AND own.partition_no = positions.partition_no
                AND record_offset >= reached
        ) AS oldest
    FROM positions
)
SELECT
    group_id, topic, partition_no, checked_at, lag_records,
    CASE
        WHEN oldest < date_trunc('day', checked_at) - INTERVAL 1 DAY THEN date_trunc('day', oldest)
        WHEN oldest < date_trunc('hour', checked_at) - INTERVAL 1 HOUR
            THEN date_trunc('hour', oldest)
        ELSE date_trunc('minute', oldest)
    END AS unread_since,
    coalesce((epoch_us(checked_at) - epoch_us(unread_since)) / 6e7, 0) AS delay_minutes,
    produced, consumed,
    CASE
        WHEN lag_records <= 0 THEN 0
        WHEN consumed > produced THEN lag_records * 60 / (consumed - produced)
    END AS catch_up_minutes
FROM waiting
