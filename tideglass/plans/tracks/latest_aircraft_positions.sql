SELECT
    icao24, callsign, origin_country, longitude, latitude, altitude_m, velocity_ms, heading,
    received_at
FROM {{recent_aircraft_pings}}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY received_at DESC, id DESC) = 1
