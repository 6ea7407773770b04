SELECT
    aoi_id, aoi_name, (min_lat + max_lat) / 2 AS lat, (min_lon + max_lon) / 2 AS lon,
    [
        [min_lon, min_lat], [max_lon, min_lat], [max_lon, max_lat], [min_lon, max_lat],
        [min_lon, min_lat]
    ] AS outline
FROM aoi
