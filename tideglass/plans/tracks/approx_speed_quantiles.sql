SELECT
    aoi_id, count(*) AS pings,
    quantile_disc(speed_knots, 0.5)::DOUBLE AS p50_knots,
    quantile_disc(speed_knots, 0.9)::DOUBLE AS p90_knots,
    quantile_disc(speed_knots, 0.99)::DOUBLE AS p99_knots
FROM vessel_tracks
JOIN aoi ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
WHERE speed_knots < 102.3
GROUP BY aoi_id
