SELECT *
FROM (
    SELECT
        'vessel' AS kind, mmsi::TEXT AS asset_id, vessel_name AS asset_name,
        latitude, longitude, received_at, speed_knots, loitering
    FROM {{current_vessels}}
    UNION ALL
    SELECT 'aircraft', icao24, callsign, latitude, longitude, received_at, NULL, false
    FROM {{latest_aircraft_positions}}
    WHERE altitude_m BETWEEN 0 AND 15000
)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
