SELECT
    to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS messages,
    count(*) - count(delay) AS untimed,
    count(*) FILTER (delay > 60) AS late,
    quantile_cont(delay, 0.5) AS median_delay_s,
    quantile_cont(delay, 0.95) AS p95_delay_s,
    max(delay) AS max_delay_s
FROM (
    SELECT received_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay
    FROM {{ais_frames}}
    WHERE fault IS DISTINCT FROM 'bad_json'
)
GROUP BY hour_start
