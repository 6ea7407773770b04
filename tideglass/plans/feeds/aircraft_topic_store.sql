SELECT
    partition_no, record_offset, doc ->> 'icao24' AS icao24, doc ->> 'callsign' AS callsign,
    doc ->> 'origin_country' AS origin_country, latitude, longitude,
    try_cast(doc ->> 'altitude_m' AS DECIMAL(10, 2)) AS altitude_m,
    try_cast(doc ->> 'velocity_ms' AS DECIMAL(8, 2)) AS velocity_ms,
    try_cast(doc ->> 'heading' AS DECIMAL(6, 2)) AS heading,
    try_cast(doc ->> 'vertical_rate' AS DECIMAL(8, 2)) AS vertical_rate,
    doc ->> 'squawk' AS squawk, doc ->> 'source' AS source, received_at
FROM {{located_topic_records}}
WHERE topic = 'adsb.aircraft' AND icao24 IS NOT NULL
    AND greatest(0, abs((doc ->> 'altitude_m')::DOUBLE)) < 99999999.995
    AND greatest(
        0, abs((doc ->> 'velocity_ms')::DOUBLE), abs((doc ->> 'vertical_rate')::DOUBLE)
    ) < 999999.995
    AND greatest(0, abs((doc ->> 'heading')::DOUBLE)) < 9999.995
