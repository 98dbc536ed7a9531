-- An expression: whole milliseconds of time_text, which is seconds or minutes and seconds.
list_transform(
    [regexp_replace(time_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')],
    lambda bare: try_cast(
        CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]*)?')
             THEN try_cast(bare AS DECIMAL(24, 3)) * 1000
             WHEN regexp_full_match(bare, '[0-9]+:[0-9]+(\.[0-9]*)?')
             THEN try_cast(split_part(bare, ':', 1) AS DECIMAL(24, 3)) * 60000
                  + try_cast(split_part(bare, ':', 2) AS DECIMAL(24, 3)) * 1000 END AS BIGINT))[1]
