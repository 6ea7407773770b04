SELECT
    aoi_id,
    count(*) FILTER (kind = 'vessel') AS vessels,
    count(*) FILTER (speed_knots >= 0.5) AS moving,
    count(*) FILTER (speed_knots < 0.5) AS docked,
    count(*) FILTER (assets.loitering) AS loitering,
    count(*) FILTER (kind = 'aircraft') AS aircraft
FROM aoi
LEFT JOIN {{current_assets}} AS assets
    ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
GROUP BY aoi_id
