SELECT
    mmsi, row_number() OVER (PARTITION BY mmsi ORDER BY received_at, id) AS ping_no,
    id, vessel_name, longitude, latitude, speed_knots, heading, received_at
FROM {{recent_vessel_pings}}
