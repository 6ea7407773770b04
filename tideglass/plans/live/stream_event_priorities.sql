WITH events AS (FROM {{placed_events}}), nearby AS (
    SELECT id, kind, status, received_at, distance_km(lat, lon, latitude, longitude) AS km
    FROM events JOIN {{stream_current_fleet}} AS fleet ON latitude BETWEEN lat - 0.2 AND lat + 0.2
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND km <= 20
        AND (speed_knots BETWEEN 0 AND 30 OR altitude_m BETWEEN 0 AND 15000)
)
SELECT
    id, aoi_id, anomaly_id,
    CASE
        WHEN confidence >= 0.65 AND count(kind) >= 2 THEN 'URGENT'
        WHEN confidence >= 0.65 OR confidence >= 0.55 AND count(kind) >= 1 THEN 'HIGH'
        WHEN confidence >= 0.45 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS priority,
    confidence, mean_delta AS ndvi_delta, lat, lon,
    count(*) FILTER (kind = 'vessel') AS nearby_vessels,
    count(*) FILTER (kind = 'aircraft') AS nearby_aircraft,
    count(*) FILTER (kind = 'vessel' AND status = 'overdue') AS overdue_vessels,
    round(min(km), 2) AS nearest_km, max(received_at) AS last_activity
FROM events LEFT JOIN nearby USING (id)
GROUP BY id, aoi_id, anomaly_id, confidence, mean_delta, lat, lon
