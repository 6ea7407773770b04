SELECT
    events.id AS event_id, mmsi, count(*) AS hits, min(received_at) AS first_at,
    max(received_at) AS last_at,
    min(distance_km(lat, lon, latitude, longitude)) AS nearest_km
FROM {{placed_events}} AS events
JOIN {{valid_vessel_pings}} AS pings ON latitude BETWEEN lat - 0.1 AND lat + 0.1
WHERE confidence >= 0.65 AND received_at >= detected_at
    AND distance_km(lat, lon, latitude, longitude) <= 5
GROUP BY ALL
