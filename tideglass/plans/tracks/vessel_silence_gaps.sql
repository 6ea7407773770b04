SELECT
    mmsi, from_at AS silent_from, received_at AS silent_to, leg_hours AS gap_hours, from_lat,
    from_lon,
    latitude AS to_lat, longitude AS to_lon, leg_km AS distance_km, leg_km > 1.5 AS moved
FROM {{vessel_legs}}
WHERE leg_hours >= 2
