SELECT
    kind, cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x,
    count(*) AS pings, count(DISTINCT asset_id) AS craft, max(received_at) AS last_at
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {{asset_pings}})
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
