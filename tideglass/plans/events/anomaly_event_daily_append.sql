SELECT
    elements.*,
    coalesce(held, 0) + count(*) OVER (
        PARTITION BY aoi_id, date_old, date_new, row_px, col_px
    ) AS copies
FROM {{event_file_elements}} AS elements
LEFT JOIN (
    SELECT aoi_id, date_old, date_new, row_px, col_px, count(*) AS held
    FROM anomaly_events GROUP BY ALL
) USING (aoi_id, date_old, date_new, row_px, col_px)
