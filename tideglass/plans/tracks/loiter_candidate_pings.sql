SELECT
    id, mmsi, vessel_name, longitude, latitude, speed_knots, heading, received_at,
    count(*) FILTER (speed_knots <= 5) OVER (PARTITION BY mmsi) AS slow_pings
FROM {{recent_vessel_pings}}
QUALIFY slow_pings >= 3
