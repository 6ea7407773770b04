WITH found AS (
    SELECT
        aoi_id, date_old, date_new,
        max(file_path) FILTER (
            contains(name, date_old) OR contains(name, day_old::TEXT)
        ) AS old_match,
        max(file_path) FILTER (
            contains(name, date_new) OR contains(name, day_new::TEXT)
        ) AS new_match,
        list_sort(list_distinct(list(file_path))) AS paths,
        coalesce(old_match, new_match) IS NOT NULL AS dated
    FROM {{dated_events}} AS events
    LEFT JOIN (SELECT *, split_part(file_path, '/', -1) AS name FROM {{raster_file_manifest}})
        USING (aoi_id)
    WHERE day_old IS NOT NULL AND day_new IS NOT NULL
    GROUP BY aoi_id, date_old, date_new
)
SELECT
    aoi_id, date_old, date_new,
    CASE WHEN dated THEN old_match ELSE coalesce(paths[-2], paths[-1]) END AS before_path,
    CASE WHEN dated THEN new_match ELSE paths[-1] END AS after_path,
    CASE WHEN dated THEN 'date' WHEN len(paths) > 0 THEN 'fallback' ELSE 'none' END AS picked_by
FROM found
