WITH named AS (
    SELECT
        *,
        vessel_name <> lag(vessel_name) OVER (PARTITION BY mmsi ORDER BY received_at, id) AS renamed
    FROM vessel_tracks
    WHERE vessel_name <> ''
), versions AS (
    SELECT
        *,
        1 + count(*) FILTER (renamed) OVER (
            PARTITION BY mmsi ORDER BY received_at, id
        ) AS version_no
    FROM named
)
SELECT
    mmsi, version_no, vessel_name, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to,
    count(*) AS pings
FROM versions
GROUP BY mmsi, version_no, vessel_name
