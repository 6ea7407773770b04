SELECT DISTINCT aoi_id, scene_date, band, height, width, x0, y0, dx, dy FROM band_tiles
