SELECT aoi_id, date_old, date_new, r AS row_px, c AS col_px, covered, new_ndvi AS ndvi
FROM {{latest_pixel_changes}}
WHERE resized
