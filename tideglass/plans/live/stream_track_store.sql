-- Each step picks a quarter of the square, in the curve's order, and turns that quarter upright.
WITH RECURSIVE located AS (
    SELECT
        *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
        CASE WHEN on_globe THEN floor((longitude + 180) / 360 * 256)::BIGINT % 256 END AS x,
        CASE WHEN on_globe THEN least(floor((latitude + 90) / 180 * 256)::BIGINT, 255) END AS y
    FROM {{asset_pings}}
), walk AS (
    SELECT DISTINCT x, y, x AS u, y AS v, 128 AS half, 0::BIGINT AS visited
    FROM located
    WHERE on_globe
    UNION ALL
    SELECT
        x, y,
        CASE WHEN v >= half THEN u % half WHEN u >= half THEN half - 1 - v ELSE v END,
        CASE WHEN v >= half THEN v % half WHEN u >= half THEN 2 * half - 1 - u ELSE u END,
        half // 2, 4 * visited + xor(3 * (u // half), v // half)
    FROM walk
    WHERE half > 0
)
SELECT
    kind, coalesce(visited, -1) AS cell, count(*) AS pings,
    min(latitude) AS min_lat, max(latitude) AS max_lat,
    min(longitude) AS min_lon, max(longitude) AS max_lon,
    min(received_at) AS first_at, max(received_at) AS last_at
FROM located LEFT JOIN (FROM walk WHERE half = 0) USING (x, y)
GROUP BY ALL
