SELECT
    aoi_id, band, left(split_part(archive_name, '_', 3), 8) AS scene_date, download_id, member_no,
    member_name, epsg, pixel_m
FROM (
    SELECT *, unnest(['B04', 'B08']) AS band
    FROM download_blocks
    QUALIFY rank() OVER (PARTITION BY aoi_id ORDER BY downloaded_at DESC, download_id DESC) = 1
)
WHERE contains(member_name, '_' || band || '_10m.jp2')
    OR contains(member_name, '_' || band || '_20m.jp2')
QUALIFY row_number() OVER (PARTITION BY aoi_id, band ORDER BY member_no) = 1
