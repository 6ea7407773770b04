SELECT
    to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start,
    coalesce(
        fault, CASE WHEN latitude <> 0 AND longitude <> 0 THEN 'ok' ELSE 'no_position' END
    ) AS outcome,
    count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM {{ais_frames}}
GROUP BY hour_start, outcome
