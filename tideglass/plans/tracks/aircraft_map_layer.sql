SELECT
    icao24,
    coalesce(
        nullif(regexp_replace(callsign, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'Unknown'
    )
        AS callsign,
    coalesce(origin_country, 'Unknown') AS origin_country, latitude, longitude,
    round_even(altitude_m::DOUBLE, 0)::INT AS altitude_m,
    round_even((coalesce(velocity_ms, 0) * 10)::DOUBLE, 0) / 10 AS velocity_ms,
    round_even(coalesce(heading, 0)::DOUBLE, 0)::INT AS heading,
    strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS last_seen
FROM {{latest_aircraft_positions}} AS latest
WHERE latest.altitude_m BETWEEN 0 AND 15000
