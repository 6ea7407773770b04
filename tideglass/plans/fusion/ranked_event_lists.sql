WITH best AS (
    SELECT *
    FROM {{correlated_events}}
    WHERE confidence >= 0.45 AND priority <> 'LOW'
    QUALIFY row_number() OVER (PARTITION BY aoi_id, anomaly_id ORDER BY event_rank) = 1
)
SELECT
    aoi_id, list_name,
    row_number() OVER (PARTITION BY aoi_id, list_name ORDER BY event_rank) AS list_no,
    id, anomaly_id, priority, confidence, ndvi_delta,
    count(*) OVER (PARTITION BY aoi_id, list_name) AS list_total
FROM (
    SELECT *, 'correlated' AS list_name, 10 AS places FROM best
    UNION ALL
    SELECT *, 'land_change', 8 FROM best WHERE ndvi_delta >= 0.35
)
QUALIFY list_no <= places
