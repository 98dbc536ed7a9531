WITH lists (kind, pattern, envelope, id_field, name_field, country_field) AS (
    VALUES ('season', 'history/seasons\.json', '$.MRData.SeasonTable.Seasons', '$.season', '$.none', '$.none'),
           ('circuit', 'history/circuits\.json', '$.MRData.CircuitTable.Circuits',
            '$.circuitId', '$.circuitName', '$.Location.country'),
           ('driver', 'history/drivers/[^/]*\.json', '$.MRData.DriverTable.Drivers',
            '$.driverId', '$.familyName', '$.nationality')
), documents AS (
    SELECT lists.*, file_id, landed_at, (CASE WHEN json_valid(content) THEN content END)::JSON AS doc
    FROM raw_files JOIN lists ON regexp_full_match(file_path, pattern)
), listed AS (
    SELECT *, json_extract(CASE WHEN json_type(doc) = 'ARRAY' THEN doc ELSE json_extract(doc, envelope) END, '$[*]') AS items
    FROM documents
), entries AS (
    SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM listed
)
SELECT kind,
       entry ->> id_field AS record_id,
       entry ->> name_field AS display_name,
       entry ->> '$.givenName' AS given_name,
       entry ->> '$.code' AS code,
       entry ->> country_field AS country,
       entry ->> '$.url' AS url
FROM entries
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, record_id ORDER BY landed_at DESC, file_id DESC, place DESC) = 1
