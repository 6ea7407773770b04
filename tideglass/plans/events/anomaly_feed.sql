SELECT
    id, row_number() OVER (ORDER BY confidence DESC, detected_at DESC NULLS LAST, id) AS feed_rank,
    aoi_id, day_old AS date_old, day_new AS date_new, row_px, col_px, patch_size,
    mean_delta, max_delta, ndvi_score, cnn_score, confidence, detected_at
FROM {{dated_events}}
WHERE confidence >= 0.45
