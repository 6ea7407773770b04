SELECT *, mmsi IN (SELECT mmsi FROM {{loitering_vessels}}) AS loitering
FROM {{latest_vessel_positions}}
WHERE speed_knots BETWEEN 0 AND 30
