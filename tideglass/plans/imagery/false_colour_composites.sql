WITH pixels AS {{scene_pixels}}, limits AS (
    SELECT
        aoi_id, scene_date, quantile_cont(value, 0.02) AS lo,
        CASE
            WHEN quantile_cont(value, 0.98) > lo THEN quantile_cont(value, 0.98)
            ELSE lo + 1
        END AS hi
    FROM (SELECT aoi_id, scene_date, unnest([b08, b04, b04]) AS value FROM pixels)
    GROUP BY aoi_id, scene_date
), levels AS (
    SELECT
        limits.*,
        floor(least(1, greatest(0, (b08 - lo) / (hi - lo))) * 255) AS red,
        floor(least(1, greatest(0, (b04 - lo) / (hi - lo))) * 255) AS green
    FROM pixels JOIN limits USING (aoi_id, scene_date)
)
SELECT
    aoi_id, scene_date, lo, hi, avg(red) AS mean_red, avg(green) AS mean_green,
    avg((red + 2 * green >= 3 * 230)::INT) AS bright_fraction
FROM levels
GROUP BY ALL
