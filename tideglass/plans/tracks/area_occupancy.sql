WITH stays AS MATERIALIZED (
    FROM {{area_stays}}
), parts AS (
    SELECT
        *, greatest(start_at, hour_start) AS since,
        least(end_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT
            aoi_id, start_at, end_at,
            unnest(generate_series(date_trunc('hour', start_at), end_at, INTERVAL 1 HOUR))
                AS hour_start
        FROM stays
    )
), crowds AS (
    SELECT aoi_id, since, count(*) AS crowd
    FROM (SELECT DISTINCT aoi_id, since FROM parts) JOIN stays USING (aoi_id)
    WHERE since BETWEEN start_at AND end_at
    GROUP BY aoi_id, since
)
SELECT
    aoi_id, hour_start, count(*) FILTER (start_at >= hour_start) AS arrivals,
    count(*) FILTER (end_at < hour_start + INTERVAL 1 HOUR) AS departures,
    max(crowd) AS peak_vessels, first(since ORDER BY crowd DESC, since) AS peak_at,
    sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS mean_vessels
FROM parts JOIN crowds USING (aoi_id, since)
GROUP BY aoi_id, hour_start
