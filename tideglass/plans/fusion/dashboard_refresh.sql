SELECT
    aoi_id, aoi_name, vessels AS active_vessels, aircraft AS active_aircraft,
    count(priority) AS anomalies, count(*) FILTER (priority IN ('URGENT', 'HIGH')) AS high_priority,
    coalesce(round(avg(confidence), 4), 0) AS avg_confidence,
    coalesce(min(date_old), 'N/A') AS earliest_date, coalesce(max(date_new), 'N/A') AS latest_date,
    TIMESTAMPTZ '2026-03-31 00:00:00+00' AS as_of
FROM aoi
JOIN {{fleet_counts}} AS fleet USING (aoi_id)
LEFT JOIN anomaly_events USING (aoi_id)
LEFT JOIN (SELECT id, priority FROM {{correlated_events}} WHERE confidence >= 0) USING (id)
GROUP BY aoi_id, aoi_name, vessels, aircraft
