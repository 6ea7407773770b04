SELECT
    aoi_id, icao24,
    row_number() OVER (PARTITION BY aoi_id ORDER BY icao24) AS list_no,
    count(*) OVER (PARTITION BY aoi_id) AS list_total,
    list_no <= 6 AS on_short_list,
    coalesce(nullif(callsign, ''), 'Unknown') AS callsign,
    round_even(altitude_m::DOUBLE, 0)::INT AS altitude_m,
    round_even((velocity_ms * 10)::DOUBLE, 0) / 10 AS velocity_ms
FROM {{latest_aircraft_positions}} AS latest
JOIN aoi ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
WHERE latest.altitude_m BETWEEN 0 AND 15000
