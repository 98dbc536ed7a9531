-- Every non-blank line of the current CSV files as a list of fields, with its file's header.
WITH split AS (
    SELECT file_path, regexp_split_to_array(content, '\r?\n') AS lines
    FROM ${_current_files} WHERE file_path LIKE '%.csv'
), numbered AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), parsed AS (
    SELECT file_path, line_no, ${_line_fields} AS fields
    FROM numbered WHERE trim(line) <> ''
)
SELECT file_path, fields,
       first_value(fields) OVER in_file AS header,
       row_number() OVER in_file > 1 AS is_data
FROM parsed
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
