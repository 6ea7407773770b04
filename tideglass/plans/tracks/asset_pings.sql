SELECT
    'vessel' AS kind, mmsi::TEXT AS asset_id, vessel_name AS asset_name, id, latitude, longitude,
    received_at
FROM vessel_tracks
UNION ALL
SELECT 'aircraft', icao24, callsign, id, latitude, longitude, received_at
FROM aircraft_tracks
