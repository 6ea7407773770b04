WITH RECURSIVE stops AS (
    SELECT mmsi, latitude, longitude
    FROM {{valid_vessel_pings}}
    WHERE speed_knots < 0.5
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at DESC, id DESC) = 1
), near AS MATERIALIZED (
    SELECT
        a.mmsi, b.mmsi AS other,
        distance_km(a.latitude, a.longitude, b.latitude, b.longitude) AS km,
        count(*) OVER (PARTITION BY a.mmsi) AS neighbours,
        count(*) OVER (PARTITION BY b.mmsi) >= 4 AS other_is_core
    FROM stops AS a JOIN stops AS b ON distance_km(
        a.latitude, a.longitude, b.latitude, b.longitude
    ) <= 1.5
), reach AS (
    SELECT mmsi, mmsi AS other FROM near WHERE neighbours >= 4
    UNION
    SELECT reach.mmsi, near.other FROM reach JOIN near ON near.mmsi = reach.other AND other_is_core
), anchors AS (
    SELECT mmsi, neighbours, first(other ORDER BY km, other) FILTER (other_is_core) AS core
    FROM near
    GROUP BY ALL
)
SELECT
    mmsi, neighbours,
    CASE
        WHEN neighbours >= 4 THEN 'core'
        WHEN core IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS point_role,
    cluster_id, nullif(count(core) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM anchors
LEFT JOIN (SELECT mmsi AS core, min(other) AS cluster_id FROM reach GROUP BY ALL) USING (core)
