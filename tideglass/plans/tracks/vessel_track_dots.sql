SELECT
    *,
    CASE
        WHEN speed_knots < 0.5 THEN 'docked'
        WHEN speed_knots < 5 THEN 'slow'
        WHEN speed_knots < 12 THEN 'medium'
        ELSE 'fast'
    END AS speed_band,
    ping_no = 1 AS is_start
FROM (
    SELECT
        mmsi, ping_no, coalesce(vessel_name, 'Unknown') AS vessel_name, longitude, latitude,
        round_even((coalesce(speed_knots, 0) * 10)::DOUBLE, 0) / 10 AS speed_knots,
        trunc(coalesce(heading, 0))::INT AS heading,
        strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS last_seen
    FROM {{vessel_track_history}}
)
