WITH followed AS (
    SELECT
        id, mmsi, latitude, longitude, received_at + INTERVAL 2 HOURS AS alert_at,
        lead(received_at) OVER (PARTITION BY mmsi ORDER BY received_at, id) AS resumed_at,
        max(received_at) OVER () AS clock
    FROM vessel_tracks
)
SELECT
    id, mmsi, latitude, longitude, alert_at, if(resumed_at IS NULL, 'open', 'closed') AS status,
    resumed_at
FROM followed
WHERE coalesce(resumed_at, clock) >= alert_at
