WITH heads AS (
    SELECT
        id, mmsi, received_at AS changed_at,
        CASE WHEN speed_knots >= 0.5 THEN 'moving' ELSE 'docked' END AS new_state
    FROM vessel_tracks
    WHERE speed_knots <> 102.3
    QUALIFY new_state IS DISTINCT FROM lag(new_state) OVER (
        PARTITION BY mmsi ORDER BY received_at, id
    )
)
SELECT *, lag(changed_at) OVER (PARTITION BY mmsi ORDER BY changed_at, id) AS previous_since
FROM heads
QUALIFY previous_since IS NOT NULL
