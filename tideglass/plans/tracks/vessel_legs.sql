-- Every valid ping with the one before it.
SELECT
    *, (epoch_us(received_at) - epoch_us(from_at)) / 3.6e9 AS leg_hours,
    CASE
        WHEN from_at IS NOT NULL THEN distance_km(from_lat, from_lon, latitude, longitude)
    END AS leg_km
FROM (
    SELECT
        *, lag(received_at) OVER along AS from_at,
        lag(latitude) OVER along AS from_lat, lag(longitude) OVER along AS from_lon
    FROM {{valid_vessel_pings}}
    WINDOW along AS (PARTITION BY mmsi ORDER BY received_at, id)
)
