SELECT
    kind, asset_id, asset_name, asset_name || ' (' || asset_id || ')' AS label, loitering,
    row_number() OVER (PARTITION BY kind ORDER BY asset_name, asset_id) AS list_no
FROM (
    SELECT
        'vessel' AS kind, mmsi::TEXT AS asset_id, coalesce(vessel_name, 'Unknown') AS asset_name,
        loitering
    FROM {{current_vessels}}
    UNION ALL
    SELECT 'aircraft', icao24, callsign, false FROM {{aircraft_map_layer}}
)
