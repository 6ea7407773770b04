SELECT
    kind, asset_id, asset_name, latitude, longitude, received_at,
    count(*) OVER (PARTITION BY kind, asset_id) AS pings
FROM {{asset_pings}}
QUALIFY row_number() OVER (PARTITION BY kind, asset_id ORDER BY received_at DESC, id DESC) = 1
