-- The latest landing of every path.
SELECT file_path, content
FROM raw_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
