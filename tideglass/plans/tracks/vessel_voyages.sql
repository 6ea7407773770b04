SELECT
    mmsi, voyage_no, min(received_at) AS start_at, max(received_at) AS end_at, count(*) AS pings,
    coalesce(sum(leg_km) FILTER (leg_hours <= 0.5), 0) AS distance_km,
    avg(speed_knots) AS avg_speed_knots
FROM (
    SELECT
        *,
        1 + count(*) FILTER (leg_hours > 0.5) OVER (
            PARTITION BY mmsi ORDER BY received_at, id
        ) AS voyage_no
    FROM {{vessel_legs}}
)
GROUP BY mmsi, voyage_no
