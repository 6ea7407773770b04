WITH gaps AS (
    SELECT
        *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
            PARTITION BY icao24 ORDER BY received_at, id
        ) AS gap
    FROM aircraft_tracks
), flights AS (
    SELECT
        *,
        count(*) FILTER (gap > 600000000) OVER (
            PARTITION BY icao24 ORDER BY received_at, id
        ) AS flight
    FROM gaps
)
SELECT
    icao24, min(received_at) AS start_at, max(received_at) AS end_at, count(*) AS pings,
    min(altitude_m) AS min_altitude_m, max(altitude_m) AS max_altitude_m,
    last(callsign ORDER BY received_at, id) AS callsign
FROM flights
GROUP BY icao24, flight
