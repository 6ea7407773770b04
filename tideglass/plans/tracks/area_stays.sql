WITH inside AS (
    SELECT aoi_id, mmsi, id, fixes.received_at, latitude, longitude
    FROM {{valid_vessel_pings}} AS fixes JOIN {{pings_inside_areas}} AS found USING (id)
    WHERE kind = 'vessel'
), marked AS (
    SELECT *, received_at >= lag(received_at) OVER along + INTERVAL 1 HOUR AS returns
    FROM inside
    WINDOW along AS (PARTITION BY aoi_id, mmsi ORDER BY received_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (returns) OVER along AS stay
    FROM marked
    WINDOW along AS (PARTITION BY aoi_id, mmsi ORDER BY received_at, id)
)
SELECT
    aoi_id, mmsi, min(received_at) AS start_at, max(received_at) AS end_at, count(*) AS pings,
    last(latitude ORDER BY received_at, id) AS latitude,
    last(longitude ORDER BY received_at, id) AS longitude
FROM numbered
GROUP BY aoi_id, mmsi, stay
