WITH pings AS (
    SELECT
        'vessel' AS kind, mmsi::TEXT AS asset_id, vessel_name AS asset_name, id, latitude,
        longitude, speed_knots, NULL AS altitude_m, received_at
    FROM vessel_tracks
    UNION ALL
    SELECT 'aircraft', icao24, callsign, id, latitude, longitude, NULL, altitude_m, received_at
    FROM aircraft_tracks
), recent AS (
    SELECT *, max(received_at) OVER () AS clock
    FROM pings
    QUALIFY received_at >= clock - INTERVAL 24 HOURS
), latest AS (
    SELECT
        *,
        max(received_at) FILTER (speed_knots >= 0.5 AND speed_knots <> 102.3) OVER craft
            AS last_moving_at,
        max(received_at) FILTER (speed_knots < 0.5) OVER craft AS last_docked_at
    FROM recent
    WINDOW craft AS (PARTITION BY kind, asset_id)
    QUALIFY (received_at, id) = max((received_at, id)) OVER craft
)
SELECT
    kind, asset_id, asset_name, latitude, longitude, speed_knots, altitude_m, received_at,
    CASE
        WHEN received_at <= clock - INTERVAL 2 HOURS THEN 'overdue'
        WHEN kind = 'aircraft' THEN 'airborne'
        WHEN last_moving_at = greatest(last_moving_at, last_docked_at) THEN 'moving'
        WHEN last_docked_at IS NOT NULL THEN 'docked'
        ELSE 'unknown'
    END AS status,
    last_moving_at, last_docked_at
FROM latest
