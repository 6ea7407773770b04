SELECT
    message_id, mmsi, vessel_name, latitude, longitude,
    speed_text::DOUBLE AS speed_knots, heading_text::INT AS heading, course_text::DOUBLE AS course,
    nav_status, coalesce(sent_at, received_at) AS event_time, 'aisstream' AS source
FROM {{ais_frames}}
WHERE fault IS NULL
