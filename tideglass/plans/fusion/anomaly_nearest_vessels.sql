SELECT
    id, row_number() OVER (PARTITION BY id ORDER BY km, mmsi) AS nearness_rank, mmsi,
    km AS distance_km
FROM (
    SELECT id, mmsi, distance_km(lat, lon, latitude, longitude) AS km
    FROM {{placed_events}} AS events
    JOIN {{latest_vessel_positions}} AS vessels ON abs(latitude) <= 90 AND abs(longitude) <= 180
)
QUALIFY nearness_rank <= 3
