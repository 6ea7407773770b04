-- A short geodesic is its chord plus a term for the ellipsoid's curvature along it.
WITH located AS (
    SELECT
        *, 6378.137 / sqrt(1 - 0.00669437999014132 * pow(sin(radians(latitude)), 2)) AS n,
        [
            cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))
        ] AS up,
        [n * up[1], n * up[2], n * up[3] * (1 - 0.00669437999014132)] AS xyz
    FROM (
        SELECT 'vessel' AS kind, mmsi::VARCHAR AS asset_id, id, latitude, longitude, received_at
        FROM vessel_tracks
        UNION ALL
        SELECT 'aircraft', icao24, id, latitude, longitude, received_at FROM aircraft_tracks
        UNION ALL BY NAME
        SELECT
            aoi_id, min_lat, max_lat, min_lon, max_lon,
            (min_lat + max_lat) / 2 AS latitude, (min_lon + max_lon) / 2 AS longitude
        FROM aoi
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
    SELECT
        a.aoi_id, p.kind, p.asset_id, p.id, p.latitude, p.longitude, p.received_at,
        p.latitude BETWEEN a.min_lat AND a.max_lat AND p.longitude BETWEEN a.min_lon AND a.max_lon
            AS in_box,
        list_distance(a.xyz, p.xyz) AS chord,
        chord * (1 + pow(list_distance(a.up, p.up), 2) / 24) AS km
    FROM located AS a JOIN located AS p ON a.aoi_id IS NOT NULL AND p.id IS NOT NULL
), found AS (
    SELECT *, 'box' AS shape FROM pairs WHERE in_box
    UNION ALL
    SELECT *, 'circle' FROM pairs WHERE km <= 20
)
SELECT
    aoi_id, shape, kind, asset_id, count(*) OVER craft AS pings, id AS ping_id, latitude, longitude,
    received_at, CASE WHEN shape = 'circle' THEN km END AS distance_km
FROM found
WINDOW craft AS (PARTITION BY aoi_id, shape, kind, asset_id)
QUALIFY (received_at, id) = max((received_at, id)) OVER craft
