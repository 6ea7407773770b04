-- The events that can be put on the map, with their estimated centre.
SELECT
    events.*,
    coalesce(nullif(patch_size, 0), 512)::DOUBLE AS p,
    max_lat - least(1, greatest(0, (row_px + p / 2) / (24 * p))) * (max_lat - min_lat) AS lat,
    min_lon + least(1, greatest(0, (col_px + p / 2) / (24 * p))) * (max_lon - min_lon) AS lon,
    concat_ws(
        '-', 'ANO', CASE WHEN day_new IS NULL THEN 'unknown' ELSE date_new END, row_px, col_px
    ) AS anomaly_id
FROM {{dated_events}} AS events
JOIN aoi USING (aoi_id)
WHERE row_px IS NOT NULL AND col_px IS NOT NULL AND confidence IS NOT NULL
