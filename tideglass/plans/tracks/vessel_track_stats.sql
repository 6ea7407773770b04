SELECT
    mmsi, count(*) AS pings, avg(speed_knots) AS avg_speed_knots,
    max(speed_knots)::DOUBLE AS max_speed_knots,
    min(received_at) AS start_at,
    first(latitude ORDER BY received_at, id) AS start_lat,
    first(longitude ORDER BY received_at, id) AS start_lon,
    max(received_at) AS last_seen
FROM {{recent_vessel_pings}}
GROUP BY mmsi
