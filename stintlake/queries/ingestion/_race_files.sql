-- The current race documents; doc is null unless the content is valid JSON.
SELECT file_path,
       split_part(file_path, '/', 2) AS dataset,
       split_part(file_path, '/', 3)::BIGINT AS season,
       replace(split_part(file_path, '/', 4), '.json', '')::BIGINT AS round,
       (CASE WHEN json_valid(content) THEN content END)::JSON AS doc
FROM ${_current_files}
WHERE regexp_full_match(file_path, 'history/(results|laps|pit_stops|qualifying)/[0-9]+/[0-9]+\.json')
