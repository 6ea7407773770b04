WITH positions AS (
    SELECT mmsi, latitude, longitude, to_timestamp(epoch_us(received_at) // 600000000 * 600) AS slot
    FROM {{valid_vessel_pings}}
    QUALIFY row_number() OVER (PARTITION BY mmsi, slot ORDER BY received_at DESC, id DESC) = 1
        AND speed_knots <= 5
)
SELECT
    a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS slots, min(slot) AS first_slot,
    max(slot) AS last_slot,
    min(distance_km(a.latitude, a.longitude, b.latitude, b.longitude)) AS closest_km
FROM positions AS a JOIN positions AS b USING (slot)
WHERE a.mmsi < b.mmsi AND distance_km(a.latitude, a.longitude, b.latitude, b.longitude) <= 0.5
GROUP BY ALL
HAVING slots >= 3
