-- The topic records that are JSON and have a usable position.
SELECT *, (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM topic_records)
WHERE latitude <> 0 AND longitude <> 0
