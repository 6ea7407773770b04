SELECT
    aoi_id, scene_date, band,
    format('{}/{}_{}_{}.tif', scene_date, aoi_name, scene_date, band) AS object_key,
    height, width, x0, y0, dx, dy,
    sum(len(pixels))::BIGINT AS pixel_count, sum(list_sum(pixels))::BIGINT AS pixel_sum
FROM band_tiles JOIN aoi USING (aoi_id)
GROUP BY ALL
