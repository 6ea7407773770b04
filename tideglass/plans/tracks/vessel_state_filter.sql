SELECT
    mmsi, vessel_name, CASE WHEN loitering THEN 'Loitering' ELSE 'Moving' END AS status,
    latitude, longitude, speed_knots, heading, received_at
FROM {{current_vessels}}
WHERE loitering OR speed_knots >= 0.5
