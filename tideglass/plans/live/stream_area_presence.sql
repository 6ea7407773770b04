WITH clock AS (
    SELECT max(received_at) FROM {{valid_vessel_pings}}
)
SELECT
    *, if((FROM clock) >= end_at + INTERVAL 1 HOUR, 'gone', 'present') AS status,
    lead(start_at) OVER (PARTITION BY aoi_id, mmsi ORDER BY start_at) AS returned_at
FROM {{area_stays}}
