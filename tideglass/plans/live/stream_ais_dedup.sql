SELECT DISTINCT mmsi, sent_at AS event_time, latitude, longitude
FROM {{ais_frames}}
WHERE mmsi <> 0 AND sent_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
