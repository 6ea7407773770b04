WITH clarity AS (
    SELECT aoi_id, scene_date, r, c, b04 BETWEEN 1 AND 5000 AND b08 BETWEEN 1 AND 5000 AS clear
    FROM {{scene_pixels}}
)
SELECT
    aoi_id, date_old, date_new, row_px, col_px, avg(delta) AS mean_delta,
    avg((o.clear AND n.clear)::INT) AS clear_fraction,
    avg(delta) FILTER (o.clear AND n.clear) AS clear_mean_delta,
    CASE
        WHEN clear_fraction < 0.5 THEN 'obscured'
        WHEN clear_mean_delta >= 0.15 THEN 'confirmed'
        ELSE 'dismissed'
    END AS verdict
FROM {{latest_pixel_changes}} AS changes
JOIN clarity AS o (aoi_id, date_old, r, c, clear) USING (aoi_id, date_old, r, c)
JOIN clarity AS n (aoi_id, date_new, r, c, clear) USING (aoi_id, date_new, r, c)
WHERE NOT resized
GROUP BY aoi_id, date_old, date_new, row_px, col_px
HAVING mean_delta >= 0.15
