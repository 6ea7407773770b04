SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS received_date, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT mmsi) AS vessels, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT * EXCLUDE (id, created_at), min(id) AS id, count(*) AS copies
    FROM vessel_tracks GROUP BY ALL
)
GROUP BY ALL
