WITH fixes AS (
    SELECT mmsi, epoch_us(received_at) AS t, latitude, longitude
    FROM {{valid_vessel_pings}}
    QUALIFY row_number() OVER (PARTITION BY mmsi, received_at ORDER BY id DESC) = 1
), legs AS (
    SELECT
        *, lead(t) OVER track AS next_t,
        lead(latitude) OVER track - latitude AS north,
        lead(longitude) OVER track - longitude AS east
    FROM fixes
    WINDOW track AS (PARTITION BY mmsi ORDER BY t)
), frames AS (
    SELECT *, unnest(range((t // 600000000 + 1) * 600000000, next_t, 600000000)) AS frame
    FROM legs
    WHERE next_t - t <= 1800000000
)
SELECT mmsi, to_timestamp(t // 1000000) AS frame_at, latitude, longitude, false AS interpolated
FROM fixes
WHERE t % 600000000 = 0
UNION ALL
SELECT
    mmsi, to_timestamp(frame // 1000000), latitude + north * (frame - t) / (next_t - t),
    CASE WHEN abs(east) > 180
        THEN (longitude + (east - 360 * sign(east)) * (frame - t) / (next_t - t) + 540) % 360 - 180
        ELSE longitude + east * (frame - t) / (next_t - t)
    END,
    true
FROM frames
