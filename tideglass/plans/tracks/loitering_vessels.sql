SELECT
    mmsi, count(*) AS pings,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 6e7 AS duration_minutes,
    avg(coalesce(speed_knots, 0)) AS avg_speed_knots,
    min(lat) AS center_lat, min(lon) AS center_lon,
    round(max(distance_km(lat, lon, latitude, longitude)), 6) AS radius_km
FROM (
    SELECT
        *, avg(latitude) OVER (PARTITION BY mmsi) AS lat,
        avg(longitude) OVER (PARTITION BY mmsi) AS lon
    FROM {{recent_vessel_pings}}
)
GROUP BY mmsi
HAVING count(*) FILTER (speed_knots <= 5) >= 3 AND pings >= 8 AND duration_minutes >= 45
    AND avg_speed_knots <= 5 AND max(distance_km(lat, lon, latitude, longitude)) <= 1.5
