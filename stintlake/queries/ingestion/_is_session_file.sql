-- An expression: whether file_path is that of an accepted session file.
regexp_full_match(file_path, 'sessions/[0-9]+/[0-9]+/(FP1|FP2|FP3|Q|S|R)/(laps|weather|telemetry_[^/]*)\.csv')
AND try_cast(split_part(file_path, '/', 2) AS BIGINT) >= 2018
