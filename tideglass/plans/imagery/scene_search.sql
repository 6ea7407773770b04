WITH edges AS (
    SELECT
        product_id, product_name, content_start, cloud_cover,
        footprint[i].lon AS x1, footprint[i].lat AS y1, footprint[i + 1].lon AS x2,
        footprint[i + 1].lat AS y2
    FROM (SELECT DISTINCT *, unnest(range(1, len(footprint))) AS i FROM scene_catalog)
    WHERE collection_name = 'SENTINEL-2' AND product_type = 'S2MSI2A'
        AND content_start > TIMESTAMPTZ '2026-03-01 00:00:00+00'
        AND content_start < TIMESTAMPTZ '2026-03-31 00:00:00+00'
), tested AS (
    SELECT *, list_transform(
        [[min_lon, min_lat], [max_lon, min_lat], [max_lon, max_lat], [min_lon, max_lat]],
        lambda corner: (x2 - x1) * (corner[2] - y1) - (y2 - y1) * (corner[1] - x1)
    ) AS sides
    FROM edges JOIN aoi ON least(y1, y2) <= max_lat AND greatest(y1, y2) >= min_lat
)
SELECT
    aoi_id,
    row_number() OVER (PARTITION BY aoi_id ORDER BY content_start DESC, product_id) AS scene_rank,
    product_id, product_name, content_start, cloud_cover, scene_rank = 1 AS selected
FROM tested
GROUP BY aoi_id, product_id, product_name, content_start, cloud_cover
-- Either an edge meets the box, or the box's first corner lies inside the footprint.
HAVING bool_or(
    least(x1, x2) <= max_lon AND greatest(x1, x2) >= min_lon AND list_min(sides) <= 0
        AND list_max(sides) >= 0
)
    OR count(*) FILTER ((y1 > min_lat) <> (y2 > min_lat) AND (sides[1] > 0) = (y2 > y1)) % 2 = 1
QUALIFY scene_rank <= 5
