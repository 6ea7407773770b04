SELECT *
FROM {{successive_pixel_changes}} AS changes
SEMI JOIN (
    SELECT aoi_id, list_sort(list(DISTINCT scene_date))[-2] AS date_old, max(scene_date) AS date_new
    FROM band_tiles
    GROUP BY aoi_id
) USING (aoi_id, date_old, date_new)
