SELECT
    correlated.* EXCLUDE (event_rank), cnn_score,
    coalesce(day_old::TEXT, 'N/A') AS date_old, coalesce(day_new::TEXT, 'N/A') AS date_new,
    row_px, col_px, patch_size
FROM {{correlated_events}} AS correlated
JOIN {{dated_events}} AS events USING (id)
WHERE correlated.confidence >= 0
QUALIFY row_number() OVER (PARTITION BY correlated.aoi_id, anomaly_id ORDER BY event_rank) = 1
