WITH surroundings AS (
    SELECT
        id, aoi_id, anomaly_id, confidence, mean_delta AS ndvi_delta, lat, lon,
        count(*) FILTER (kind = 'vessel') AS nearby_vessels,
        count(*) FILTER (kind = 'aircraft') AS nearby_aircraft,
        min(distance_km) AS nearest_km, max(received_at) AS last_activity,
        CASE
            WHEN confidence >= 0.65 AND count(kind) >= 2 THEN 1
            WHEN confidence >= 0.65 OR confidence >= 0.55 AND count(kind) >= 1 THEN 2
            WHEN confidence >= 0.45 THEN 3
            ELSE 4
        END AS urgency
    FROM {{placed_events}} AS events
    LEFT JOIN {{anomaly_nearby_assets}} AS nearby USING (id)
    GROUP BY id, aoi_id, anomaly_id, confidence, mean_delta, lat, lon
)
SELECT
    id, aoi_id, anomaly_id, ['URGENT', 'HIGH', 'MEDIUM', 'LOW'][urgency] AS priority,
    'NEW' AS status,
    confidence, ndvi_delta, lat, lon, nearby_vessels, nearby_aircraft, nearest_km, last_activity,
    row_number() OVER (PARTITION BY aoi_id ORDER BY urgency, confidence DESC, id) AS event_rank
FROM surroundings
