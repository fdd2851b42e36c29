SELECT file_path, modified_at, size_bytes,
       first(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path) AS original_path
FROM landing_files JOIN {{bronze_landing_inventory}} USING (file_path, modified_at)
WHERE selected AND size_bytes > 0
QUALIFY file_path != original_path
