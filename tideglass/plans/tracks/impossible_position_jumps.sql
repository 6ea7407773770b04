SELECT
    mmsi, count(leg_km) AS legs, count(*) FILTER (jump) AS jumps,
    max(leg_km) FILTER (jump) AS longest_jump_km,
    min(received_at) FILTER (jump) AS first_jump_at, max(received_at) FILTER (jump) AS last_jump_at
FROM (SELECT *, leg_km > 1.5 AND leg_km > 111.12 * leg_hours AS jump FROM {{vessel_legs}})
GROUP BY mmsi
HAVING jumps > 0
