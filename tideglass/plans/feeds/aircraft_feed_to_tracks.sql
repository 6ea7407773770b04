SELECT
    message_id, state_no, icao24, callsign, origin_country, latitude, longitude,
    try_cast(altitude_m::TEXT AS DECIMAL(10, 2)) AS altitude_m,
    try_cast(velocity_ms::TEXT AS DECIMAL(8, 2)) AS velocity_ms,
    try_cast(heading::TEXT AS DECIMAL(6, 2)) AS heading,
    try_cast(vertical_rate::TEXT AS DECIMAL(8, 2)) AS vertical_rate,
    squawk, source, event_time AS received_at
FROM {{adsb_feed_publish}} AS r
WHERE latitude <> 0 AND longitude <> 0
    AND greatest(0, abs(r.altitude_m)) < 99999999.995
    AND greatest(0, abs(r.velocity_ms), abs(r.vertical_rate)) < 999999.995
    AND greatest(0, abs(r.heading)) < 9999.995
    AND EXISTS (
        FROM aoi WHERE latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon
            AND max_lon
    )
