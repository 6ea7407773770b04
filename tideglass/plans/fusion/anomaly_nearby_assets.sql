SELECT
    id, kind, asset_id, asset_name, round(km, 2) AS distance_km, received_at,
    row_number() OVER (PARTITION BY id, kind ORDER BY km, asset_id) AS nearness_rank
FROM (
    SELECT *, distance_km(lat, lon, latitude, longitude) AS km
    FROM {{placed_events}} AS events
    JOIN {{current_assets}} AS assets ON distance_km(lat, lon, latitude, longitude) <= 20
)
