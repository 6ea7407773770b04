WITH activity AS (
    SELECT
        aoi_id, radius_km,
        CASE
            WHEN confidence >= 0.65 AND count(kind) >= 2 THEN 'urgent'
            WHEN confidence >= 0.65 OR confidence >= 0.55 AND count(kind) >= 1 THEN 'high'
            WHEN confidence >= 0.45 THEN 'medium'
            ELSE 'low'
        END AS priority
    FROM (SELECT *, unnest([5, 20, 50, 200]) AS radius_km FROM {{placed_events}})
    LEFT JOIN {{current_assets}} AS assets
        ON distance_km(lat, lon, latitude, longitude) <= radius_km
    GROUP BY id, aoi_id, confidence, radius_km
)
SELECT
    aoi_id, radius_km,
    count(*) FILTER (priority = 'urgent') AS urgent_events,
    count(*) FILTER (priority = 'high') AS high_events,
    count(*) FILTER (priority = 'medium') AS medium_events,
    count(*) FILTER (priority = 'low') AS low_events
FROM activity
GROUP BY ALL
