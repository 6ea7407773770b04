SELECT
    a.id AS aircraft_ping_id, v.id AS vessel_ping_id, icao24, mmsi, altitude_m,
    distance_km(a.latitude, a.longitude, v.latitude, v.longitude) AS distance_km,
    (epoch_us(a.received_at) - epoch_us(v.received_at)) / 1e6 AS seconds_apart
FROM aircraft_tracks AS a
JOIN {{valid_vessel_pings}} AS v
    ON epoch_us(v.received_at) BETWEEN epoch_us(a.received_at) - 300000000
        AND epoch_us(a.received_at) + 300000000
WHERE altitude_m <= 1000 AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND distance_km <= 2
