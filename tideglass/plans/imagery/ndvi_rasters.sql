SELECT
    aoi_id, scene_date, r // 32 * 32 AS row_off, c // 32 * 32 AS col_off,
    count(DISTINCT c) AS block_width,
    list(pixels.ndvi ORDER BY r, c) AS ndvi, min(pixels.ndvi) AS min_ndvi,
    max(pixels.ndvi) AS max_ndvi
FROM {{scene_pixels}} AS pixels
GROUP BY ALL
