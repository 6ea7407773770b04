SELECT red.* EXCLUDE (band)
FROM {{archived_rasters}} AS red
JOIN {{archived_rasters}} AS infrared USING (aoi_id, scene_date, height, width)
WHERE red.band = 'B04' AND infrared.band = 'B08'
