SELECT
    count(*) AS total_events,
    coalesce(round(avg(confidence), 4), 0) AS avg_confidence,
    coalesce(round(max(confidence), 4), 0) AS top_confidence,
    count(DISTINCT date_old || '_' || date_new) AS date_pairs,
    coalesce(min(date_old), 'N/A') AS earliest_date,
    coalesce(max(date_new), 'N/A') AS latest_date
FROM anomaly_events
