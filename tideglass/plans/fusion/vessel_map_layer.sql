SELECT
    mmsi, dots.vessel_name, dots.latitude, dots.longitude, dots.speed_knots, dots.heading,
    last_seen, speed_band,
    CASE
        WHEN nearest_event_km IS NOT NULL AND loitering THEN 'Correlated | Loitering'
        WHEN nearest_event_km IS NOT NULL THEN 'Correlated'
        WHEN loitering THEN 'Loitering'
        ELSE 'Normal'
    END AS alert_flag
FROM {{current_vessels}} AS vessels
JOIN {{vessel_track_dots}} AS dots USING (mmsi)
LEFT JOIN {{correlated_vessels}} AS correlated USING (mmsi)
QUALIFY ping_no = max(ping_no) OVER (PARTITION BY mmsi)
