-- The events with their two dates as dates, where they are real ones.
SELECT
    *,
    CASE
        WHEN date_old SIMILAR TO '\d{8}' THEN try_strptime(date_old, '%Y%m%d')::DATE
    END AS day_old,
    CASE WHEN date_new SIMILAR TO '\d{8}' THEN try_strptime(date_new, '%Y%m%d')::DATE END AS day_new
FROM anomaly_events
