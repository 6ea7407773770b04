SELECT
    mmsi, vessel_name, latitude, longitude, received_at,
    min(distance_km(lat, lon, latitude, longitude)) AS nearest_event_km
FROM {{current_vessels}} AS vessels
JOIN {{placed_events}} AS events ON distance_km(lat, lon, latitude, longitude) <= 20
WHERE confidence >= 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
