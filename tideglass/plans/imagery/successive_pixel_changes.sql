-- Every pixel of a complete scene, with the NDVI that its area's next complete scene has there.
WITH scenes AS {{complete_scenes}}, pixels AS MATERIALIZED {{scene_pixels}}, pairs AS (
    SELECT
        aoi_id, scene_date,
        lead(scene_date) OVER (PARTITION BY aoi_id ORDER BY scene_date) AS date_new
    FROM scenes
), placed AS (
    SELECT
        o.aoi_id, o.scene_date AS date_old, date_new, r, c, o.ndvi AS old_ndvi,
        o.height <> n.height OR o.width <> n.width AS resized,
        CASE WHEN resized THEN (o.x0 + (c + 0.5) * o.dx - n.x0) / n.dx ELSE c + 0.5 END AS u,
        CASE WHEN resized THEN (n.y0 - (o.y0 - (r + 0.5) * o.dy)) / n.dy ELSE r + 0.5 END AS v,
        u >= 0 AND u < n.width AND v >= 0 AND v < n.height AS covered,
        least(greatest(u - 0.5, 0), n.width - 1) AS x,
        least(greatest(v - 0.5, 0), n.height - 1) AS y
    FROM pixels AS o
    JOIN pairs USING (aoi_id, scene_date)
    JOIN scenes AS n ON n.aoi_id = o.aoi_id AND n.scene_date = date_new
), corners AS (
    SELECT
        *, floor(y)::BIGINT + unnest([0, 0, 1, 1]) AS new_r,
        floor(x)::BIGINT + unnest([0, 1, 0, 1]) AS new_c
    FROM placed
)
SELECT
    k.aoi_id, date_old, date_new, k.r, k.c, k.r // 16 * 16 AS row_px, k.c // 16 * 16 AS col_px,
    resized, covered,
    CASE
        WHEN covered THEN sum(n.ndvi * (1 - abs(y - new_r)) * (1 - abs(x - new_c)))
        ELSE 0
    END AS new_ndvi,
    abs(new_ndvi - old_ndvi) AS delta
FROM corners AS k
JOIN pixels AS n ON n.aoi_id = k.aoi_id AND n.scene_date = date_new AND n.r = new_r AND n.c = new_c
GROUP BY k.aoi_id, date_old, date_new, k.r, k.c, resized, covered, old_ndvi
