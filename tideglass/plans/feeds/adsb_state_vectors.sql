WITH polls AS (
    SELECT
        message_id,
        CASE WHEN json_valid(payload) THEN json_extract(payload, '$.states[*]') END AS states
    FROM feed_messages
    WHERE feed = 'adsb' AND http_status = 200
)
SELECT
    message_id,
    state_no,
    v ->> 0 AS icao24,
    v ->> 1 AS callsign,
    v ->> 2 AS origin_country,
    to_timestamp((v ->> 3)::BIGINT) AS time_position,
    to_timestamp((v ->> 4)::BIGINT) AS last_contact,
    (v ->> 5)::DOUBLE AS longitude,
    (v ->> 6)::DOUBLE AS latitude,
    (v ->> 7)::DOUBLE AS baro_altitude,
    (v ->> 8)::BOOLEAN AS on_ground,
    (v ->> 9)::DOUBLE AS velocity,
    (v ->> 10)::DOUBLE AS true_track,
    (v ->> 11)::DOUBLE AS vertical_rate,
    (v ->> 12)::INT[] AS sensors,
    (v ->> 13)::DOUBLE AS geo_altitude,
    v ->> 14 AS squawk,
    (v ->> 15)::BOOLEAN AS spi,
    (v ->> 16)::INT AS position_source
FROM (
    SELECT message_id, generate_subscripts(states, 1) - 1 AS state_no, unnest(states) AS v
    FROM polls
)
