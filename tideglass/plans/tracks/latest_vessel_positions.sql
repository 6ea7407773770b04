SELECT mmsi, vessel_name, longitude, latitude, speed_knots, heading, nav_status, received_at
FROM {{recent_vessel_pings}}
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at DESC, id DESC) = 1
