SELECT
    partition_no, record_offset, (doc ->> 'mmsi')::BIGINT AS mmsi,
    doc ->> 'vessel_name' AS vessel_name,
    latitude, longitude,
    try_cast(doc ->> 'speed_knots' AS DECIMAL(6, 2)) AS speed_knots,
    try_cast(doc ->> 'heading' AS DECIMAL(6, 2)) AS heading,
    try_cast(doc ->> 'course' AS DECIMAL(6, 2)) AS course,
    (doc ->> 'nav_status')::INT AS nav_status, doc ->> 'source' AS source, received_at
FROM {{located_topic_records}}
WHERE topic = 'ais.vessels' AND mmsi IS NOT NULL
    AND greatest(
        0,
        abs((doc ->> 'speed_knots')::DOUBLE),
        abs((doc ->> 'heading')::DOUBLE),
        abs((doc ->> 'course')::DOUBLE)
    ) < 9999.995
