SELECT
    aoi_id, kind, (received_at AT TIME ZONE 'UTC')::DATE AS ping_date, count(*) AS pings,
    count(DISTINCT asset_id) AS craft, min(received_at) AS first_at, max(received_at) AS last_at
FROM {{pings_inside_areas}}
GROUP BY ALL
