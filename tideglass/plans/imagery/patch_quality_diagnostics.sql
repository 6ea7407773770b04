SELECT
    id, side, window_h, window_w,
    greatest(avg((value = 0)::INT), avg((level <= 3)::INT)) AS nodata_fraction,
    avg((level >= 230)::INT) AS bright_fraction,
    near_edge,
    nodata_fraction >= 0.25 AS high_nodata,
    CASE
        WHEN bright_fraction >= 0.35 THEN 'high'
        WHEN bright_fraction >= 0.15 THEN 'moderate'
        ELSE 'ok'
    END AS brightness
FROM {{event_window_levels}}
GROUP BY id, side, window_h, window_w, near_edge
