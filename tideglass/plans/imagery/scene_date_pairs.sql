WITH listed AS (
    SELECT aoi_id, list_sort(list_distinct(list(scene_date))) AS scene_dates
    FROM aoi LEFT JOIN band_tiles USING (aoi_id)
    GROUP BY aoi_id
), paired AS (
    SELECT
        *, scene_dates[-2] AS date_old,
        CASE WHEN len(scene_dates) >= 2 THEN scene_dates[-1] END AS date_new
    FROM listed
)
SELECT
    paired.*,
    CASE
        WHEN date_old IS NULL THEN 'too_few'
        WHEN o.height IS NULL OR n.height IS NULL THEN 'incomplete'
        WHEN o.height = n.height AND o.width = n.width THEN 'ready'
        ELSE 'needs_alignment'
    END AS status
FROM paired
LEFT JOIN {{complete_scenes}} AS o ON o.aoi_id = paired.aoi_id AND o.scene_date = date_old
LEFT JOIN {{complete_scenes}} AS n ON n.aoi_id = paired.aoi_id AND n.scene_date = date_new
