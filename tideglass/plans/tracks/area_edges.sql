SELECT
    aoi_id, min_lat, max_lat, min_lon, max_lon,
    geom[i].lon AS x1, geom[i].lat AS y1, geom[i + 1].lon AS x2, geom[i + 1].lat AS y2
FROM (SELECT *, unnest(range(1, len(geom))) AS i FROM aoi)
