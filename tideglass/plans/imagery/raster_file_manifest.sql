SELECT DISTINCT aoi_id, file_path, modified_at, size_bytes
FROM imagery_files
WHERE regexp_matches(file_path, '\.(tif|tiff|TIF|TIFF)$')
