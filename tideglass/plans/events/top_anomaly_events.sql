SELECT
    row_number() OVER (ORDER BY confidence DESC, detected_at DESC NULLS LAST, id) AS event_rank,
    * EXCLUDE (loaded_at)
FROM anomaly_events
WHERE confidence IS NOT NULL
QUALIFY event_rank <= 50
