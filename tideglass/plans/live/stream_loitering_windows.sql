WITH windowed AS (
    SELECT
        *,
        to_timestamp(
            (epoch_us(received_at) // 3600000000 - unnest([0, 1, 2])) * 3600
        ) AS window_start
    FROM {{valid_vessel_pings}}
), centred AS (
    SELECT *, avg(latitude) OVER own AS lat, avg(longitude) OVER own AS lon
    FROM windowed
    WINDOW own AS (PARTITION BY mmsi, window_start)
)
SELECT
    mmsi, window_start, count(*) AS pings,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 6e7 AS duration_minutes,
    avg(coalesce(speed_knots, 0)) AS avg_speed_knots, min(lat) AS center_lat,
    min(lon) AS center_lon,
    round(max(distance_km(lat, lon, latitude, longitude)), 6) AS radius_km
FROM centred
GROUP BY mmsi, window_start
HAVING pings >= 8 AND duration_minutes >= 45 AND avg_speed_knots <= 5
    AND max(distance_km(lat, lon, latitude, longitude)) <= 1.5
