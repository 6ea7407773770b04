SELECT
    aoi_id, band, count(*) AS pixel_count,
    quantile_disc(value, 0.02)::DOUBLE AS lo, quantile_disc(value, 0.98)::DOUBLE AS hi
FROM {{raster_pixels}}
GROUP BY ALL
