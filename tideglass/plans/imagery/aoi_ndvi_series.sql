WITH centres AS (
    SELECT aoi_id, scene_date, ndvi, y0 - (r + 0.5) * dy AS lat, x0 + (c + 0.5) * dx AS lon
    FROM {{scene_pixels}}
    WHERE b04 + b08 <> 0
), inside AS (
    SELECT aoi_id, scene_date, ndvi, lat, lon
    FROM (
        SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
        FROM centres JOIN {{area_edges}} AS edges USING (aoi_id)
        WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT
    aoi_id, scene_date, count(ndvi) AS pixel_count, avg(ndvi) AS mean_ndvi,
    median(ndvi) AS median_ndvi,
    avg(ndvi) - lag(avg(ndvi)) OVER (PARTITION BY aoi_id ORDER BY scene_date) AS mean_change
FROM {{complete_scenes}} AS scenes
SEMI JOIN aoi USING (aoi_id)
LEFT JOIN inside USING (aoi_id, scene_date)
GROUP BY aoi_id, scene_date
