SELECT
    aoi_id, date_old, date_new, row_px, col_px, count(id) > 0 AS is_stored, count(id) AS copies,
    min(id) AS first_id
FROM (SELECT DISTINCT aoi_id, date_old, date_new, row_px, col_px FROM {{event_file_elements}})
LEFT JOIN anomaly_events USING (aoi_id, date_old, date_new, row_px, col_px)
GROUP BY aoi_id, date_old, date_new, row_px, col_px
