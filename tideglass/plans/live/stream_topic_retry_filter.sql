WITH stamped AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ->> '$.timestamp' END AS stamp
    FROM topic_records
    WHERE topic IN ('ais.vessels', 'adsb.aircraft')
), timed AS (
    SELECT
        *,
        CASE WHEN regexp_matches(stamp, ':.*(Z|[+-][\d:]+| UTC)$')
            THEN try_cast(replace(stamp, ' +0000 UTC', 'Z') AS TIMESTAMPTZ)
        END AS event_time,
        (epoch_us(received_at) - epoch_us(event_time)) / 3.6e9 AS hours_late
    FROM stamped
)
SELECT
    topic, date_trunc('hour', coalesce(event_time, received_at)) AS hour_start,
    count(DISTINCT payload) FILTER (abs(hours_late) <= 1) AS passed,
    count(*) FILTER (abs(hours_late) <= 1) - passed AS repeats,
    count(*) FILTER (hours_late > 1) AS too_late,
    count(*) FILTER (hours_late < -1) AS too_early,
    count(*) FILTER (event_time IS NULL) AS untimed
FROM timed
GROUP BY topic, hour_start
