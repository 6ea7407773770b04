SELECT
    aoi_id, date_old, date_new, row_px, col_px, mean_delta, (mean_delta >= 0.15)::INT AS label,
    list_transform(range(256), lambda i: own[i % len(own) + 1]) AS deltas,
    count(*) OVER (PARTITION BY label) AS label_count
FROM (
    SELECT
        aoi_id, date_old, date_new, row_px, col_px, avg(delta) AS mean_delta,
        list(delta ORDER BY r, c) AS own
    FROM {{latest_pixel_changes}}
    GROUP BY ALL
)
