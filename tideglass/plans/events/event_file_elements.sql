-- The elements with a position of every event file that is a JSON array.
WITH files AS (
    SELECT DISTINCT
        file_path, aoi_id,
        regexp_extract(
            file_path, '/events/anomalies_(\d{8})_vs_(\d{8})\.json$', ['older', 'newer']
        ) AS dates,
        CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS elements
    FROM imagery_files
    WHERE regexp_matches(file_path, '/events/anomalies_\d{8}_vs_\d{8}\.json$')
)
SELECT
    file_path, event_no, aoi_id, dates.older AS date_old, dates.newer AS date_new,
    (e ->> 'row')::INT AS row_px, (e ->> 'col')::INT AS col_px,
    (e ->> 'patch_size')::INT AS patch_size,
    (e ->> 'mean_delta')::DOUBLE AS mean_delta, (e ->> 'max_delta')::DOUBLE AS max_delta,
    (e ->> 'ndvi_score')::DOUBLE AS ndvi_score, (e ->> 'cnn_score')::DOUBLE AS cnn_score,
    (e ->> 'confidence')::DOUBLE AS confidence,
    try_cast(e ->> 'detected_at' AS TIMESTAMPTZ) AS detected_at
FROM (SELECT *, generate_subscripts(elements, 1) - 1 AS event_no, unnest(elements) AS e FROM files)
WHERE row_px IS NOT NULL AND col_px IS NOT NULL
