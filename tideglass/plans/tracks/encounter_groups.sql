WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS other
    FROM {{vessel_encounters}}
), reach AS (
    SELECT mmsi, mmsi AS other FROM links
    UNION
    SELECT reach.mmsi, links.other FROM reach JOIN links ON links.mmsi = reach.other
)
SELECT *
FROM (SELECT mmsi, count(*) AS partners FROM links GROUP BY mmsi)
JOIN (SELECT mmsi, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY mmsi)
    USING (mmsi)
