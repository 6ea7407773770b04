SELECT
    message_id, mmsi, vessel_name, latitude, longitude,
    try_cast(speed_text AS DECIMAL(6, 2)) AS speed_knots,
    try_cast(heading_text AS DECIMAL(6, 2)) AS heading,
    try_cast(course_text AS DECIMAL(6, 2)) AS course,
    nav_status, 'aisstream' AS source, received_at
FROM {{ais_frames}}
WHERE fault IS NULL AND latitude <> 0 AND longitude <> 0
    AND greatest(
        0, abs(speed_text::DOUBLE), abs(heading_text::DOUBLE), abs(course_text::DOUBLE)
    ) < 9999.995
    AND EXISTS (
        FROM aoi WHERE latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon
            AND max_lon
    )
