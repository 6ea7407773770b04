SELECT
    aoi_id, date_old, date_new, row_px, col_px, 16 AS patch_size,
    round_even(avg(delta), 4) AS mean_delta, round_even(max(delta), 4) AS max_delta
FROM {{latest_pixel_changes}}
GROUP BY ALL
HAVING avg(delta) >= 0.15
