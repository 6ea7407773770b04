WITH track AS (
    SELECT mmsi, id, row_number() OVER along AS ping_no, lead(received_at) OVER along AS next_at
    FROM {{valid_vessel_pings}}
    WINDOW along AS (PARTITION BY mmsi ORDER BY received_at, id)
), stays AS (
    SELECT *, ping_no - row_number() OVER (PARTITION BY aoi_id, mmsi ORDER BY ping_no) AS stay
    FROM track JOIN {{pings_inside_areas}} AS inside USING (id)
    WHERE kind = 'vessel'
)
SELECT
    aoi_id, mmsi, row_number() OVER (PARTITION BY aoi_id, mmsi ORDER BY stay) AS visit_no,
    min(received_at) AS entered_at, max(received_at) AS last_inside_at,
    last(next_at ORDER BY ping_no) AS left_at,
    (epoch_us(last_inside_at) - epoch_us(entered_at)) / 6e7 AS dwell_minutes, count(*) AS pings
FROM stays
GROUP BY aoi_id, mmsi, stay
