-- Every pixel of every event's patch, before and after, with its contrast-stretched level.
WITH windows AS (
    SELECT
        id, side, aoi_id, scene_date, band,
        least(greatest(row_px, 0), height - 1) AS first_r,
        least(patch_size, height - first_r) AS window_h,
        least(greatest(col_px, 0), width - 1) AS first_c,
        least(patch_size, width - first_c) AS window_w,
        least(
            row_px, col_px, height::BIGINT - row_px - patch_size,
            width::BIGINT - col_px - patch_size
        )
            < patch_size / 4 AS near_edge
    FROM (
        SELECT *, unnest(['before', 'after']) AS side, unnest([date_old, date_new]) AS scene_date
        FROM anomaly_events
        WHERE row_px IS NOT NULL AND col_px IS NOT NULL AND patch_size > 0
    )
    JOIN {{archived_rasters}} AS rasters USING (aoi_id, scene_date)
    QUALIFY band = max(band) OVER (PARTITION BY id, side)
), cut AS (
    SELECT *
    FROM windows JOIN {{raster_pixels}} AS pixels USING (aoi_id, scene_date, band)
    WHERE r >= first_r AND r < first_r + window_h AND c >= first_c AND c < first_c + window_w
), limits AS (
    SELECT
        id, side, quantile_cont(value, 0.02) AS lo,
        CASE
            WHEN quantile_cont(value, 0.98) > lo THEN quantile_cont(value, 0.98)
            ELSE lo + 1
        END AS hi
    FROM (SELECT id, side, unnest([value, value, value]) AS value FROM cut)
    GROUP BY id, side
)
SELECT *, floor(least(1, greatest(0, (value - lo) / (hi - lo))) * 255)::INT AS level
FROM cut JOIN limits USING (id, side)
