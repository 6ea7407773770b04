SELECT
    id, anomaly_id, coalesce(day_old::TEXT, 'N/A') AS date_old,
    coalesce(day_new::TEXT, 'N/A') AS date_new, lat, lon,
    list_transform(range(65), lambda i: [
        lon + CASE
            WHEN abs(cos(radians(lat))) < 1e-6 THEN 0
            ELSE 20 * sin(i * pi() / 32) / (111 * cos(radians(lat)))
        END,
        lat + 20 * cos(i * pi() / 32) / 111
    ]) AS ring,
    y0 - (row_px + p / 2) * dy AS true_lat, x0 + (col_px + p / 2) * dx AS true_lon
FROM {{placed_events}} AS events
LEFT JOIN {{archived_rasters}} AS rasters
    ON rasters.aoi_id = events.aoi_id AND scene_date = events.date_old AND band = 'B04'
