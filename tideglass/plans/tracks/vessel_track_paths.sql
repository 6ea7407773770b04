WITH pings AS {{vessel_track_history}}
SELECT
    mmsi, piece_no, count(*) AS points, min(received_at) AS start_at, max(received_at) AS end_at,
    list([longitude, latitude] ORDER BY ping_no) AS path
FROM (SELECT DISTINCT mmsi, (ping_no - 1) // 200 AS piece_no FROM pings)
JOIN pings USING (mmsi)
WHERE ping_no - 1 BETWEEN 200 * piece_no AND 200 * piece_no + 200
GROUP BY mmsi, piece_no
HAVING points >= 2
