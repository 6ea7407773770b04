SELECT * EXCLUDE (file_path, event_no)
FROM {{event_file_elements}} AS elements
ANTI JOIN anomaly_events USING (aoi_id, date_old, date_new, row_px, col_px)
QUALIFY row_number() OVER (
    PARTITION BY aoi_id, date_old, date_new, row_px, col_px ORDER BY file_path, event_no
) = 1
