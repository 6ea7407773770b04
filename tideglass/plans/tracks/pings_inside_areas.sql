-- The pings strictly inside each polygon: on no edge, and with an odd number of edges to the east.
SELECT aoi_id, kind, asset_id, id, received_at
FROM (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM {{asset_pings}} AS pings
    JOIN {{area_edges}} AS edges
        ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2) AND longitude BETWEEN min_lon
            AND max_lon
)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND (side > 0) = (y2 > y1)) % 2 = 1
    AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
