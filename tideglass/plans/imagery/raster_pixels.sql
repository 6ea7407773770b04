SELECT
    aoi_id, scene_date, band, row_off + i // block_width AS r, col_off + i % block_width AS c, value
FROM (
    SELECT * EXCLUDE (pixels), generate_subscripts(pixels, 1) - 1 AS i, unnest(pixels) AS value
    FROM band_tiles
)
