WITH candidates AS (
    SELECT
        mmsi, vessel_name, latitude, longitude, received_at, true AS is_stored, 0 AS major,
        id AS minor
    FROM vessel_tracks
    UNION ALL
    SELECT
        (doc ->> 'mmsi')::BIGINT, doc ->> 'vessel_name', latitude, longitude, received_at,
        false, partition_no, record_offset
    FROM {{located_topic_records}}
    WHERE topic = 'ais.vessels'
)
SELECT
    mmsi, vessel_name, latitude, longitude, received_at,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY mmsi) THEN 'updated'
        ELSE 'inserted'
    END AS last_action
FROM candidates
WHERE mmsi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mmsi ORDER BY received_at DESC, is_stored DESC, major DESC, minor DESC
) = 1
