SELECT
    vessels.* EXCLUDE (loitering),
    CASE
        WHEN loitering THEN 'Loitering'
        WHEN speed_knots >= 0.5 THEN 'Moving'
        ELSE 'Docked'
    END AS status,
    pings, avg_speed_knots, max_speed_knots
FROM {{current_vessels}} AS vessels
JOIN {{vessel_track_stats}} AS figures USING (mmsi)
