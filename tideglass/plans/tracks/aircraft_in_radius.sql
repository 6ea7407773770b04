SELECT
    aoi_id, icao24, callsign, origin_country, longitude, latitude, altitude_m, velocity_ms, heading,
    received_at, distance_km(lat, lon, latitude, longitude) AS distance_km
FROM {{recent_aircraft_pings}} AS pings
JOIN {{aoi_map_layer}} AS centres ON distance_km(lat, lon, latitude, longitude) <= 20
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY aoi_id, icao24 ORDER BY received_at DESC, id DESC) = 1
