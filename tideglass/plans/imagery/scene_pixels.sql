SELECT *, CASE WHEN b04 + b08 = 0 THEN 0 ELSE (b08 - b04) / (b08 + b04) END AS ndvi
FROM (
    SELECT
        aoi_id, scene_date, r, c, max(value) FILTER (band = 'B04') AS b04,
        max(value) FILTER (band = 'B08') AS b08
    FROM {{raster_pixels}}
    GROUP BY ALL
)
JOIN {{complete_scenes}} AS scenes USING (aoi_id, scene_date)
