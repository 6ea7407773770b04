WITH events AS (SELECT * FROM {{placed_events}} WHERE detected_at IS NOT NULL), hits AS (
    SELECT events.id, kind, asset_id, received_at, distance_km(lat, lon, latitude, longitude) AS km
    FROM events JOIN {{asset_pings}} AS pings ON latitude BETWEEN lat - 0.2 AND lat + 0.2
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND km <= 20
        AND epoch_us(detected_at) - epoch_us(received_at) BETWEEN 0 AND 86400000000
)
SELECT
    id,
    count(*) FILTER (kind = 'vessel') AS vessel_pings,
    count(*) FILTER (kind = 'aircraft') AS aircraft_pings,
    count(DISTINCT asset_id) FILTER (kind = 'vessel') AS vessels,
    count(DISTINCT asset_id) FILTER (kind = 'aircraft') AS aircraft,
    min(km) AS nearest_km, max(received_at) AS last_activity
FROM events LEFT JOIN hits USING (id)
GROUP BY id
