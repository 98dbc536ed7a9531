-- An expression: the unquoted fields of a CSV line.
list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END)
