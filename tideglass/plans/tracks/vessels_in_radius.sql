SELECT
    aoi_id, mmsi, vessel_name, longitude, latitude, speed_knots, heading, received_at,
    distance_km(lat, lon, latitude, longitude) AS distance_km
FROM {{recent_vessel_pings}} AS pings
JOIN {{aoi_map_layer}} AS centres ON distance_km(lat, lon, latitude, longitude) <= 20
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY aoi_id, mmsi ORDER BY received_at DESC, id DESC) = 1
