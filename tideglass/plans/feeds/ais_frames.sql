-- Every vessel message with its fields and the first reason to drop it, if any.
WITH documents AS (
    SELECT message_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM feed_messages
    WHERE feed = 'ais'
), frames AS (
    SELECT *, doc -> 'MetaData' AS meta, list_filter(
        [
            doc -> '$.Message.PositionReport',
            doc -> '$.Message.StandardClassBPositionReport',
            doc -> '$.Message.ExtendedClassBPositionReport'
        ],
        lambda candidate: len(json_keys(candidate)) > 0
    )[1] AS report
    FROM documents
)
SELECT
    message_id,
    received_at,
    (meta ->> 'MMSI')::BIGINT AS mmsi,
    regexp_replace(coalesce(meta ->> 'ShipName', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS vessel_name,
    (meta ->> 'latitude')::DOUBLE AS latitude,
    (meta ->> 'longitude')::DOUBLE AS longitude,
    report ->> 'Sog' AS speed_text,
    report ->> 'TrueHeading' AS heading_text,
    report ->> 'Cog' AS course_text,
    (report ->> 'NavigationalStatus')::INT AS nav_status,
    CASE WHEN regexp_matches(meta ->> 'time_utc', ':.*(Z|[+-][\d:]+| UTC)$')
        THEN try_cast(replace(meta ->> 'time_utc', ' +0000 UTC', 'Z') AS TIMESTAMPTZ)
    END AS sent_at,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN report IS NULL THEN 'no_report'
        WHEN json_type(meta, 'ShipName') = 'NULL' THEN 'null_name'
        WHEN coalesce(mmsi, 0) = 0 THEN 'no_mmsi'
    END AS fault
FROM frames
