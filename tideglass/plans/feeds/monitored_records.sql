-- The topic records with the consumer group that is monitored on their topic.
SELECT *
FROM topic_records
JOIN (
    VALUES ('vessel-consumer-group', 'ais.vessels'), ('aircraft-consumer-group', 'adsb.aircraft')
) AS monitored (group_id, topic) USING (topic)
