WITH candidates AS (
    SELECT * EXCLUDE (id, loaded_at), true AS is_stored, '' AS file_path, id AS event_no
    FROM anomaly_events
    WHERE date_old IS NOT NULL AND date_new IS NOT NULL AND row_px IS NOT NULL
        AND col_px IS NOT NULL
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{event_file_elements}}
)
SELECT
    * EXCLUDE (is_stored, file_path, event_no),
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER patch THEN 'updated'
        ELSE 'inserted'
    END AS last_action
FROM candidates
WINDOW patch AS (PARTITION BY aoi_id, date_old, date_new, row_px, col_px)
QUALIFY row_number() OVER (
    patch ORDER BY detected_at DESC NULLS LAST, is_stored DESC, file_path DESC, event_no DESC
) = 1
