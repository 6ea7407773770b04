SELECT
    message_id,
    state_no,
    regexp_replace(icao24, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS icao24,
    regexp_replace(coalesce(callsign, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS callsign,
    origin_country, latitude, longitude,
    baro_altitude AS altitude_m, velocity AS velocity_ms, true_track AS heading, vertical_rate,
    on_ground, squawk, received_at AS event_time, 'opensky' AS source
FROM {{adsb_state_vectors}} AS vectors
JOIN feed_messages USING (message_id)
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND on_ground IS NOT TRUE
