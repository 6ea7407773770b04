SELECT
    aoi_id, patch_size, row_px, col_px, count(*) AS detections,
    min(day_new) AS first_date, max(day_new) AS last_date, avg(best) AS avg_confidence,
    last(best ORDER BY day_new) AS last_confidence, max(pause) AS longest_pause_days
FROM (
    SELECT
        aoi_id, patch_size, row_px, col_px, day_new, max(confidence) AS best,
        day_new - lag(day_new) OVER (
            PARTITION BY aoi_id, patch_size, row_px, col_px ORDER BY day_new
        ) AS pause
    FROM {{dated_events}}
    WHERE row_px IS NOT NULL AND col_px IS NOT NULL AND confidence IS NOT NULL
        AND patch_size > 0 AND day_new IS NOT NULL
    GROUP BY aoi_id, patch_size, row_px, col_px, day_new
)
GROUP BY ALL
HAVING detections >= 2
