WITH slow AS (
    SELECT *, received_at > lag(received_at) OVER track + INTERVAL 30 MINUTES AS opens
    FROM {{valid_vessel_pings}}
    WHERE coalesce(speed_knots, 0) <= 5
    WINDOW track AS (PARTITION BY mmsi ORDER BY received_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mmsi ORDER BY received_at, id) AS episode
    FROM slow
), centred AS (
    SELECT *, favg(latitude) OVER own AS lat, favg(longitude) OVER own AS lon
    FROM numbered
    WINDOW own AS (PARTITION BY mmsi, episode)
), episodes AS (
    SELECT
        mmsi, min(received_at) AS start_at, max(received_at) AS end_at, count(*) AS pings,
        avg(coalesce(speed_knots, 0)) AS avg_speed_knots, min(lat) AS center_lat,
        min(lon) AS center_lon, max(distance_km(lat, lon, latitude, longitude)) AS farthest
    FROM centred
    GROUP BY mmsi, episode
)
SELECT * EXCLUDE (farthest), round(farthest, 6) AS radius_km, farthest <= 1.5 AS loitering
FROM episodes
WHERE pings >= 8 AND end_at >= start_at + INTERVAL 45 MINUTES
